-- uses: stg_weather
-- Daily weather from the latest forecast of each hour.
SELECT
    CAST(recorded_at AS DATE) AS date,
    CAST(count(*) AS BIGINT) AS hour_count,
    min(temperature_c) AS min_temperature_c,
    max(temperature_c) AS max_temperature_c,
    avg(temperature_c) AS avg_temperature_c,
    sum(precipitation_mm) AS total_precipitation_mm,
    max(wind_speed_kmh) AS max_wind_speed_kmh,
    avg(humidity_pct) AS avg_humidity_pct
FROM stg_weather
GROUP BY 1
