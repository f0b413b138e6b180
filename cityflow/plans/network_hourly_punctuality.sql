-- uses: stg_transit
-- Whole-network punctuality per hour, over stop updates.
SELECT
    date_trunc('hour', recorded_at) AS date_hour,
    CAST(count(*) AS BIGINT) AS stop_update_count,
    CAST(count(DISTINCT trip_id) AS BIGINT) AS trip_count,
    CAST(count(DISTINCT route_id) AS BIGINT) AS route_count,
    avg(arrival_delay_seconds) AS avg_delay_seconds,
    ((CAST(count_if(arrival_delay_seconds BETWEEN -60 AND 300) AS BIGINT) * 20000 + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS on_time_pct
FROM stg_transit
WHERE arrival_delay_seconds IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY 1
