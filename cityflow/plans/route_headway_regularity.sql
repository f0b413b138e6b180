-- uses: shared/trip_arrivals
-- Seconds between consecutive arrivals of one route, stop and start date, summed up per route and stop.
WITH headways AS (
    SELECT route_id, stop_id, arrival_time - lag(arrival_time) OVER (PARTITION BY route_id, stop_id, start_date ORDER BY arrival_time) AS gap
    FROM trip_arrivals
)
SELECT route_id, stop_id, count(*) AS arrival_count, count(gap) AS headway_count, avg(gap) AS avg_headway_seconds,
    max(gap) AS max_headway_seconds, CASE WHEN avg(gap) > 0 THEN stddev_pop(gap) / avg(gap) END AS headway_variation
FROM headways
GROUP BY route_id, stop_id
