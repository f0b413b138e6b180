-- uses: stg_transit
-- Per route and day, on-time percentage over the trailing seven calendar days.
WITH daily AS (
    SELECT route_id, CAST(recorded_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS n,
           CAST(count_if(arrival_delay_seconds BETWEEN -60 AND 300) AS BIGINT) AS ok
    FROM stg_transit
    WHERE arrival_delay_seconds IS NOT NULL AND route_id IS NOT NULL AND recorded_at IS NOT NULL
    GROUP BY 1, 2
),
rolled AS (
    SELECT a.route_id, a.date, a.n AS daily_update_count, CAST(sum(b.n) AS BIGINT) AS total, CAST(sum(b.ok) AS BIGINT) AS ok
    FROM daily a JOIN daily b ON a.route_id = b.route_id AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
    GROUP BY 1, 2, 3
)
SELECT route_id, date, daily_update_count, total AS rolling_7day_update_count,
       ((ok * 20000 + total) // (2 * total)) / 100.0::DOUBLE AS rolling_7day_on_time_pct
FROM rolled
