-- uses: network_hourly_punctuality, stg_weather
-- Each hour of network punctuality next to its latest weather forecast.
SELECT n.date_hour, n.stop_update_count, n.avg_delay_seconds, n.on_time_pct,
       w.temperature_c, w.precipitation_mm, w.wind_speed_kmh, w.humidity_pct
FROM network_hourly_punctuality n LEFT JOIN stg_weather w ON w.recorded_at = n.date_hour
