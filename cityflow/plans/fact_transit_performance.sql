-- uses: stg_transit
-- Hourly punctuality per route over stop updates with an arrival delay; on-time band -60..300 s.
SELECT
    date_trunc('hour', recorded_at) AS date_hour,
    route_id,
    avg(arrival_delay_seconds) AS avg_delay_seconds,
    max(arrival_delay_seconds) AS max_delay_seconds,
    CAST(count(DISTINCT trip_id) AS BIGINT) AS trip_count,
    CAST(count(*) AS BIGINT) AS stop_update_count,
    ((CAST(count_if(arrival_delay_seconds BETWEEN -60 AND 300) AS BIGINT) * 20000 + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS on_time_pct
FROM stg_transit
WHERE arrival_delay_seconds IS NOT NULL
GROUP BY 1, 2
