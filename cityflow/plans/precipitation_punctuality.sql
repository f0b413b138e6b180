-- uses: stg_transit, stg_weather
-- Each route's punctuality in wet hours against dry hours.
SELECT
    t.route_id,
    CASE WHEN w.precipitation_mm > 0 THEN 'wet' ELSE 'dry' END AS condition,
    CAST(count(*) AS BIGINT) AS stop_update_count,
    avg(t.arrival_delay_seconds) AS avg_delay_seconds,
    ((CAST(count_if(t.arrival_delay_seconds BETWEEN -60 AND 300) AS BIGINT) * 20000 + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS on_time_pct
FROM stg_transit t JOIN stg_weather w ON w.recorded_at = date_trunc('hour', t.recorded_at)
WHERE t.arrival_delay_seconds IS NOT NULL AND t.route_id IS NOT NULL AND t.recorded_at IS NOT NULL
  AND w.precipitation_mm IS NOT NULL AND w.precipitation_mm >= 0
GROUP BY 1, 2
