-- uses: stg_incidents
-- Daily request counts per neighborhood and service; 'closed' compared lower-cased, untrimmed.
SELECT
    CAST(requested_datetime AS DATE) AS date,
    neighborhood,
    service_name,
    CAST(count(*) AS BIGINT) AS incident_count,
    CAST(NULL AS DOUBLE) AS avg_resolution_hours,
    CAST(count_if(status IS NOT NULL AND lower(status) <> 'closed') AS BIGINT) AS open_count,
    CAST(count_if(coalesce(lower(status) = 'closed', false)) AS BIGINT) AS closed_count
FROM stg_incidents
WHERE neighborhood IS NOT NULL
GROUP BY 1, 2, 3
