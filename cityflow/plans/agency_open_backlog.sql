-- uses: stg_incidents
-- Current open, closed and unknown-status requests per agency.
SELECT
    agency_responsible,
    CAST(count(*) AS BIGINT) AS request_count,
    CAST(count_if(status IS NOT NULL AND lower(status) <> 'closed') AS BIGINT) AS open_count,
    CAST(count_if(coalesce(lower(status) = 'closed', false)) AS BIGINT) AS closed_count,
    CAST(count_if(status IS NULL) AS BIGINT) AS unknown_count,
    CAST(count(DISTINCT service_name) AS BIGINT) AS service_count,
    min(CASE WHEN status IS NOT NULL AND lower(status) <> 'closed' THEN requested_datetime END) AS oldest_open_requested_at
FROM stg_incidents
GROUP BY agency_responsible
