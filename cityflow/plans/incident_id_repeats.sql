-- uses: incident_record_versions
-- Requests seen in two or more records, with the distinct statuses they carried.
SELECT service_request_id, CAST(count(*) AS BIGINT) AS record_count,
       CAST(count(DISTINCT ingested_at) AS BIGINT) AS pull_count,
       coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []) AS statuses
FROM incident_record_versions
GROUP BY service_request_id
HAVING count(*) >= 2
