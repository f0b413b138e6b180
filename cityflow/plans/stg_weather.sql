-- Staged weather: one row per forecast hour, newest pull wins, NULL values included.
WITH positions AS (
    SELECT timezone('UTC', w.ingested_at) AS ingested_at, w.raw_data AS j, CAST(t.key AS INTEGER) AS i, t.value AS tv
    FROM weather_raw w, json_each(w.raw_data, '$.hourly.time') t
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
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY recorded_at
        ORDER BY ingested_at DESC NULLS LAST, temperature_c ASC NULLS LAST, precipitation_mm ASC NULLS LAST,
                 wind_speed_kmh ASC NULLS LAST, humidity_pct ASC NULLS LAST
    ) AS rn
    FROM typed
)
SELECT recorded_at, temperature_c, precipitation_mm, wind_speed_kmh, humidity_pct, ingested_at
FROM ranked
WHERE rn = 1
