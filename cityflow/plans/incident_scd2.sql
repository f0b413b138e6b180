-- uses: incident_record_versions
-- Status history as validity intervals, one row per run of an unchanged status.
WITH per_pull AS (
    SELECT service_request_id, ingested_at, status
    FROM (SELECT *, row_number() OVER (
            PARTITION BY service_request_id, ingested_at
            ORDER BY requested_datetime ASC NULLS LAST, status ASC NULLS LAST, service_name ASC NULLS LAST,
                     agency_responsible ASC NULLS LAST, address ASC NULLS LAST, latitude ASC NULLS LAST,
                     longitude ASC NULLS LAST, neighborhood ASC NULLS LAST, source ASC NULLS LAST) AS rn
          FROM incident_record_versions)
    WHERE rn = 1
),
marked AS (
    SELECT *, lag(status) OVER (PARTITION BY service_request_id ORDER BY ingested_at) AS prev,
           row_number() OVER (PARTITION BY service_request_id ORDER BY ingested_at) AS n
    FROM per_pull
),
runs AS (
    SELECT service_request_id, ingested_at AS valid_from, status
    FROM marked
    WHERE n = 1 OR status IS DISTINCT FROM prev
)
SELECT service_request_id, valid_from, status,
       lead(valid_from) OVER (PARTITION BY service_request_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY service_request_id ORDER BY valid_from) IS NULL AS is_current
FROM runs
