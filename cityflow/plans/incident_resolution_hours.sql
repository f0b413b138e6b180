-- uses: stg_incidents
-- Hours from request to the update time of the first version seen closed, per neighborhood and service.
WITH envelopes AS (
    SELECT DISTINCT ingested_at, source, raw_data FROM incidents_raw WHERE json_type(raw_data) = 'ARRAY'
),
versions AS (
    SELECT
        timezone('UTC', e.ingested_at) AS ingested_at,
        CASE WHEN json_type(r.value, '$.service_request_id') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(r.value, '$.service_request_id') END AS service_request_id,
        CASE WHEN json_type(r.value, '$.status_description') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(r.value, '$.status_description') END AS status,
        try_strptime(CASE WHEN json_type(r.value, '$.updated_datetime') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(r.value, '$.updated_datetime') END, ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S']) AS updated_datetime
    FROM envelopes e, json_each(e.raw_data) r
),
first_closed AS (
    SELECT service_request_id, updated_datetime AS resolved_at
    FROM (SELECT *, row_number() OVER (PARTITION BY service_request_id
                                       ORDER BY ingested_at ASC NULLS LAST, updated_datetime ASC NULLS LAST) AS rn
          FROM versions
          WHERE service_request_id IS NOT NULL AND lower(status) = 'closed')
    WHERE rn = 1
),
rows AS (
    SELECT s.neighborhood, s.service_name,
           (epoch_us(f.resolved_at) - epoch_us(s.requested_datetime)) / 3600000000.0::DOUBLE AS hours
    FROM stg_incidents s LEFT JOIN first_closed f USING (service_request_id)
    WHERE s.neighborhood IS NOT NULL AND s.service_name IS NOT NULL
)
SELECT neighborhood, service_name, CAST(count(*) AS BIGINT) AS request_count,
       CAST(count(hours) AS BIGINT) AS resolved_count,
       avg(hours) AS avg_resolution_hours, max(hours) AS max_resolution_hours
FROM rows
GROUP BY 1, 2
