-- uses: stg_transit
-- Punctuality per stop across routes and times.
SELECT
    stop_id,
    CAST(count(*) AS BIGINT) AS stop_update_count,
    CAST(count(DISTINCT trip_id) AS BIGINT) AS trip_count,
    CAST(count(DISTINCT route_id) AS BIGINT) AS route_count,
    avg(arrival_delay_seconds) AS avg_delay_seconds,
    max(arrival_delay_seconds) AS max_delay_seconds,
    ((CAST(count_if(arrival_delay_seconds BETWEEN -60 AND 300) AS BIGINT) * 20000 + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS on_time_pct
FROM stg_transit
WHERE stop_id IS NOT NULL AND arrival_delay_seconds IS NOT NULL
GROUP BY stop_id
