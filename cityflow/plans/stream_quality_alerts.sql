-- Records of each distinct envelope with the text of the checked columns; objects and arrays are no text.
WITH transit AS (
    SELECT r.ingested_at, e.value AS e, u.value AS u
    FROM (SELECT DISTINCT * FROM transit_raw) r, json_each(r.raw_data, '$.Entities') e, json_each(e.value, '$.TripUpdate.StopTimeUpdates') u
    WHERE json_type(r.raw_data, '$.Entities') = 'ARRAY' AND json_type(e.value, '$.TripUpdate.StopTimeUpdates') = 'ARRAY'
),
weather AS (
    SELECT r.ingested_at, t.value AS t, json_extract(r.raw_data, '$.hourly.temperature_2m[' || t.key || ']') AS c
    FROM (SELECT DISTINCT * FROM weather_raw) r, json_each(r.raw_data, '$.hourly.time') t
    WHERE json_type(r.raw_data, '$.hourly.time') = 'ARRAY'
),
incidents AS (
    SELECT r.ingested_at, i.value AS i
    FROM (SELECT DISTINCT * FROM incidents_raw) r, json_each(r.raw_data) i
    WHERE json_type(r.raw_data) = 'ARRAY'
),
fields AS (
    SELECT 'stg_transit' AS model, 'trip_id' AS column_name, ingested_at, json_extract(e, '$.TripUpdate.Trip.TripId') AS v FROM transit
    UNION ALL SELECT 'stg_transit', 'route_id', ingested_at, json_extract(e, '$.TripUpdate.Trip.RouteId') FROM transit
    UNION ALL SELECT 'stg_transit', 'stop_id', ingested_at, json_extract(u, '$.StopId') FROM transit
    UNION ALL SELECT 'stg_weather', 'recorded_at', ingested_at, t FROM weather
    UNION ALL SELECT 'stg_weather', 'temperature_c', ingested_at, c FROM weather
    UNION ALL SELECT 'stg_incidents', 'service_request_id', ingested_at, json_extract(i, '$.service_request_id') FROM incidents
    UNION ALL SELECT 'stg_incidents', 'requested_datetime', ingested_at, json_extract(i, '$.requested_datetime') FROM incidents
    UNION ALL SELECT 'stg_incidents', 'status', ingested_at, json_extract(i, '$.status_description') FROM incidents
),
ids AS (
    SELECT i ->> '$.service_request_id' AS id, ingested_at, count(*) AS records FROM incidents GROUP BY ALL HAVING id IS NOT NULL
),
repeated AS (
    SELECT ingested_at FROM ids QUALIFY records > 1 OR ingested_at > min(ingested_at) OVER (PARTITION BY id)
)
SELECT model, column_name, 'not_null' AS rule, ingested_at, count(*) AS failures
FROM fields WHERE v IS NULL OR json_type(v) IN ('NULL', 'OBJECT', 'ARRAY') GROUP BY ALL
UNION ALL
SELECT 'stg_incidents', 'service_request_id', 'unique', ingested_at, count(*) FROM repeated GROUP BY ALL
