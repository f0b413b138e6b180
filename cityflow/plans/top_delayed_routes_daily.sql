-- uses: stg_transit
-- Per day, the five routes with the highest mean delay among routes with at least 20 updates.
WITH groups AS (
    SELECT CAST(recorded_at AS DATE) AS date, route_id, avg(arrival_delay_seconds) AS avg_delay_seconds,
           CAST(count(*) AS BIGINT) AS stop_update_count
    FROM stg_transit
    WHERE arrival_delay_seconds IS NOT NULL AND route_id IS NOT NULL AND recorded_at IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) >= 20
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY avg_delay_seconds DESC, route_id ASC) AS INTEGER) AS rank
    FROM groups
)
SELECT date, rank, route_id, avg_delay_seconds, stop_update_count FROM ranked WHERE rank <= 5
