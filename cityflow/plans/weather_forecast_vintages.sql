-- Every forecast hour of every distinct weather envelope, typed, with its lead time in hours.
WITH envelopes AS (
    SELECT DISTINCT ingested_at, source, raw_data FROM weather_raw
),
positions AS (
    SELECT timezone('UTC', w.ingested_at) AS ingested_at, w.raw_data AS j, CAST(t.key AS INTEGER) AS i, t.value AS tv
    FROM envelopes w, json_each(w.raw_data, '$.hourly.time') t
    WHERE json_type(w.raw_data, '$.hourly.time') = 'ARRAY' AND json_type(t.value) <> 'NULL'
),
typed AS (
    SELECT
        strptime(json_extract_string(tv, '$'), '%Y-%m-%dT%H:%M') AS recorded_at,
        CAST(json_extract_string(j, '$.hourly.temperature_2m[' || i || ']') AS DOUBLE) AS temperature_c,
        CAST(json_extract_string(j, '$.hourly.precipitation[' || i || ']') AS DOUBLE) AS precipitation_mm,
        CAST(json_extract_string(j, '$.hourly.wind_speed_10m[' || i || ']') AS DOUBLE) AS wind_speed_kmh,
        CAST(json_extract_string(j, '$.hourly.relative_humidity_2m[' || i || ']') AS DOUBLE) AS humidity_pct,
        ingested_at
    FROM positions
)
SELECT *, (epoch_us(recorded_at) - epoch_us(ingested_at)) / 3600000000.0::DOUBLE AS lead_hours FROM typed
