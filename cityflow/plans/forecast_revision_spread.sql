-- uses: weather_forecast_vintages, stg_weather
-- How each hour's temperature forecast moved across pulls, first to latest.
WITH firsts AS (
    SELECT recorded_at, temperature_c AS first_temperature_c
    FROM (SELECT *, row_number() OVER (PARTITION BY recorded_at ORDER BY ingested_at ASC NULLS LAST, temperature_c ASC NULLS LAST) AS rn
          FROM weather_forecast_vintages)
    WHERE rn = 1
),
agg AS (
    SELECT recorded_at, CAST(count(DISTINCT ingested_at) AS BIGINT) AS pull_count,
           min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c
    FROM weather_forecast_vintages
    GROUP BY recorded_at
)
SELECT a.recorded_at, a.pull_count, a.min_temperature_c, a.max_temperature_c,
       a.max_temperature_c - a.min_temperature_c AS temperature_range,
       f.first_temperature_c, s.temperature_c AS latest_temperature_c
FROM agg a JOIN firsts f USING (recorded_at) LEFT JOIN stg_weather s USING (recorded_at)
