-- Every record of every distinct incident envelope, typed, before latest-wins.
WITH envelopes AS (
    SELECT DISTINCT ingested_at, source, raw_data FROM incidents_raw WHERE json_type(raw_data) = 'ARRAY'
),
records AS (
    SELECT timezone('UTC', i.ingested_at) AS ingested_at, r.value AS r FROM envelopes i, json_each(i.raw_data) r
),
typed AS (
    SELECT
        CASE WHEN json_type(r, '$.service_request_id') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(r, '$.service_request_id') END AS service_request_id,
        strptime(CASE WHEN json_type(r, '$.requested_datetime') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(r, '$.requested_datetime') END, ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S']) AS requested_datetime,
        CASE WHEN json_type(r, '$.status_description') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(r, '$.status_description') END AS status,
        CASE WHEN json_type(r, '$.service_name') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(r, '$.service_name') END AS service_name,
        CASE WHEN json_type(r, '$.agency_responsible') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(r, '$.agency_responsible') END AS agency_responsible,
        CASE WHEN json_type(r, '$.address') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(r, '$.address') END AS address,
        TRY_CAST(CASE WHEN json_type(r, '$.lat') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(r, '$.lat') END AS DOUBLE) AS latitude,
        TRY_CAST(CASE WHEN json_type(r, '$.long') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(r, '$.long') END AS DOUBLE) AS longitude,
        CASE WHEN json_type(r, '$.neighborhoods_sffind_boundaries') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(r, '$.neighborhoods_sffind_boundaries') END AS neighborhood,
        CASE WHEN json_type(r, '$.source') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(r, '$.source') END AS source,
        ingested_at
    FROM records
)
SELECT * FROM typed WHERE service_request_id IS NOT NULL
