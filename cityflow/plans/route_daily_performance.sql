-- uses: stg_transit
-- Daily punctuality per route with early (< -60 s) and late (> 300 s) counts.
SELECT
    CAST(recorded_at AS DATE) AS date,
    route_id,
    CAST(count(*) AS BIGINT) AS stop_update_count,
    CAST(count(DISTINCT trip_id) AS BIGINT) AS trip_count,
    avg(arrival_delay_seconds) AS avg_delay_seconds,
    max(arrival_delay_seconds) AS max_delay_seconds,
    CAST(count_if(arrival_delay_seconds < -60) AS BIGINT) AS early_count,
    CAST(count_if(arrival_delay_seconds > 300) AS BIGINT) AS late_count,
    ((CAST(count_if(arrival_delay_seconds BETWEEN -60 AND 300) AS BIGINT) * 20000 + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS on_time_pct
FROM stg_transit
WHERE arrival_delay_seconds IS NOT NULL AND route_id IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY 1, 2
