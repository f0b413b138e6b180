-- Stored payloads lacking the keys or container kinds the staging models rely on.
WITH checks AS (
    SELECT timezone('UTC', ingested_at) AS ingested_at, source, '$.current_weather' AS path,
           json_type(raw_data, '$.current_weather') AS kind, 'OBJECT' AS want FROM weather_raw
    UNION ALL
    SELECT timezone('UTC', ingested_at), source, '$.hourly', json_type(raw_data, '$.hourly'), 'OBJECT' FROM weather_raw
    UNION ALL
    SELECT timezone('UTC', ingested_at), source, '$.Entities', json_type(raw_data, '$.Entities'), 'ARRAY' FROM transit_raw
    UNION ALL
    SELECT timezone('UTC', ingested_at), source, '$', json_type(raw_data), 'ARRAY' FROM incidents_raw
)
SELECT DISTINCT ingested_at, source, path, CASE WHEN kind IS NULL THEN 'missing' ELSE 'wrong_kind' END AS problem
FROM checks
WHERE kind IS NULL OR kind <> want
