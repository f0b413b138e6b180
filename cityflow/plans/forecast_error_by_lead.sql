-- uses: weather_forecast_vintages, stg_weather
-- Temperature forecast error by lead day against the latest forecast of the hour.
SELECT
    CAST(floor(v.lead_hours / 24) AS BIGINT) AS lead_day,
    CAST(count(*) AS BIGINT) AS forecast_count,
    avg(abs(v.temperature_c - s.temperature_c)) AS mean_abs_error,
    max(abs(v.temperature_c - s.temperature_c)) AS max_abs_error
FROM weather_forecast_vintages v JOIN stg_weather s USING (recorded_at)
WHERE v.temperature_c IS NOT NULL AND s.temperature_c IS NOT NULL
GROUP BY 1
