-- Freshness of each distinct weather pull: current-conditions time, storage lag, forecast span.
WITH env AS (
    SELECT DISTINCT timezone('UTC', ingested_at) AS ingested_at, raw_data FROM weather_raw
),
hours AS (
    SELECT env.ingested_at, env.raw_data,
           min(try_strptime(json_extract_string(t.value, '$'), '%Y-%m-%dT%H:%M')) AS first_hour,
           max(try_strptime(json_extract_string(t.value, '$'), '%Y-%m-%dT%H:%M')) AS last_hour,
           count(*) AS n
    FROM env, json_each(env.raw_data, '$.hourly.time') t
    WHERE json_type(env.raw_data, '$.hourly.time') = 'ARRAY'
    GROUP BY 1, 2
),
cur AS (
    SELECT ingested_at, raw_data,
           try_strptime(CASE WHEN json_type(raw_data, '$.current_weather.time') IN ('OBJECT', 'ARRAY') THEN NULL
                        ELSE json_extract_string(raw_data, '$.current_weather.time') END, '%Y-%m-%dT%H:%M') AS current_weather_time
    FROM env
)
SELECT c.ingested_at, c.current_weather_time,
       (epoch_us(c.ingested_at) - epoch_us(c.current_weather_time)) / 60000000.0::DOUBLE AS lag_minutes,
       h.first_hour AS first_forecast_hour, h.last_hour AS last_forecast_hour,
       CAST(coalesce(h.n, 0) AS BIGINT) AS hour_count
FROM cur c LEFT JOIN hours h USING (ingested_at, raw_data)
