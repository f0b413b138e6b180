-- uses: incident_record_versions, stg_incidents
-- Per request: versions seen, when, first and latest status, and when first seen closed.
WITH firsts AS (
    SELECT service_request_id, status AS first_status
    FROM (SELECT *, row_number() OVER (PARTITION BY service_request_id ORDER BY ingested_at ASC NULLS LAST, status ASC NULLS LAST) AS rn
          FROM incident_record_versions)
    WHERE rn = 1
),
agg AS (
    SELECT service_request_id, CAST(count(*) AS BIGINT) AS version_count,
           CAST(count(DISTINCT ingested_at) AS BIGINT) AS pull_count,
           min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at,
           min(CASE WHEN lower(status) = 'closed' THEN ingested_at END) AS first_closed_seen_at
    FROM incident_record_versions
    GROUP BY service_request_id
)
SELECT a.service_request_id, a.version_count, a.pull_count, a.first_seen_at, a.last_seen_at,
       f.first_status, s.status AS last_status, a.first_closed_seen_at
FROM agg a JOIN firsts f USING (service_request_id) JOIN stg_incidents s USING (service_request_id)
