-- uses: stg_transit, dim_date
-- Each route's punctuality in rush hours against other hours, through the calendar.
SELECT
    t.route_id,
    d.is_rush_hour,
    CAST(count(*) AS BIGINT) AS stop_update_count,
    avg(t.arrival_delay_seconds) AS avg_delay_seconds,
    ((CAST(count_if(t.arrival_delay_seconds BETWEEN -60 AND 300) AS BIGINT) * 20000 + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS on_time_pct
FROM stg_transit t JOIN dim_date d ON d.date_hour = date_trunc('hour', t.recorded_at)
WHERE t.arrival_delay_seconds IS NOT NULL AND t.route_id IS NOT NULL AND t.recorded_at IS NOT NULL
GROUP BY 1, 2
