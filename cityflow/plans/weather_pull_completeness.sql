-- Per distinct weather pull: forecast hours, null times, short or long measure arrays, missing values.
WITH env AS (
    SELECT DISTINCT timezone('UTC', ingested_at) AS ingested_at, raw_data FROM weather_raw
),
lengths AS (
    SELECT
        ingested_at, raw_data,
        CASE WHEN json_type(raw_data, '$.hourly.time') = 'ARRAY' THEN json_array_length(raw_data, '$.hourly.time') ELSE 0 END AS hours,
        CASE WHEN json_type(raw_data, '$.hourly.temperature_2m') = 'ARRAY' THEN json_array_length(raw_data, '$.hourly.temperature_2m') END AS l1,
        CASE WHEN json_type(raw_data, '$.hourly.precipitation') = 'ARRAY' THEN json_array_length(raw_data, '$.hourly.precipitation') END AS l2,
        CASE WHEN json_type(raw_data, '$.hourly.wind_speed_10m') = 'ARRAY' THEN json_array_length(raw_data, '$.hourly.wind_speed_10m') END AS l3,
        CASE WHEN json_type(raw_data, '$.hourly.relative_humidity_2m') = 'ARRAY' THEN json_array_length(raw_data, '$.hourly.relative_humidity_2m') END AS l4
    FROM env
),
positions AS (
    SELECT
        env.ingested_at, env.raw_data,
        count_if(json_type(t.value) = 'NULL') AS null_times,
        sum(CASE WHEN json_type(t.value) = 'NULL' THEN 0 ELSE
              CASE WHEN coalesce(json_type(env.raw_data, '$.hourly.temperature_2m[' || t.key || ']'), 'NULL') = 'NULL' THEN 1 ELSE 0 END
            + CASE WHEN coalesce(json_type(env.raw_data, '$.hourly.precipitation[' || t.key || ']'), 'NULL') = 'NULL' THEN 1 ELSE 0 END
            + CASE WHEN coalesce(json_type(env.raw_data, '$.hourly.wind_speed_10m[' || t.key || ']'), 'NULL') = 'NULL' THEN 1 ELSE 0 END
            + CASE WHEN coalesce(json_type(env.raw_data, '$.hourly.relative_humidity_2m[' || t.key || ']'), 'NULL') = 'NULL' THEN 1 ELSE 0 END
            END) AS missing
    FROM env, json_each(env.raw_data, '$.hourly.time') t
    WHERE json_type(env.raw_data, '$.hourly.time') = 'ARRAY'
    GROUP BY 1, 2
)
SELECT
    l.ingested_at,
    CAST(l.hours AS BIGINT) AS hour_count,
    CAST(coalesce(p.null_times, 0) AS BIGINT) AS null_time_count,
    CAST((CASE WHEN l.hours > 0 AND (l.l1 IS NULL OR l.l1 < l.hours) THEN 1 ELSE 0 END)
       + (CASE WHEN l.hours > 0 AND (l.l2 IS NULL OR l.l2 < l.hours) THEN 1 ELSE 0 END)
       + (CASE WHEN l.hours > 0 AND (l.l3 IS NULL OR l.l3 < l.hours) THEN 1 ELSE 0 END)
       + (CASE WHEN l.hours > 0 AND (l.l4 IS NULL OR l.l4 < l.hours) THEN 1 ELSE 0 END) AS BIGINT) AS short_array_count,
    CAST((CASE WHEN coalesce(l.l1, 0) > l.hours THEN 1 ELSE 0 END)
       + (CASE WHEN coalesce(l.l2, 0) > l.hours THEN 1 ELSE 0 END)
       + (CASE WHEN coalesce(l.l3, 0) > l.hours THEN 1 ELSE 0 END)
       + (CASE WHEN coalesce(l.l4, 0) > l.hours THEN 1 ELSE 0 END) AS BIGINT) AS long_array_count,
    CAST(coalesce(p.missing, 0) AS BIGINT) AS null_value_count
FROM lengths l LEFT JOIN positions p USING (ingested_at, raw_data)
