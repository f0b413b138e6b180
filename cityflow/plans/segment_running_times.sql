-- uses: shared/trip_arrivals
-- Seconds from each stop of a trip to the next, summed up per route and pair of stops.
WITH runs AS (
    SELECT route_id, lag(stop_id) OVER trip AS from_stop_id, stop_id AS to_stop_id, arrival_time - lag(arrival_time) OVER trip AS seconds
    FROM trip_arrivals
    WINDOW trip AS (PARTITION BY route_id, start_date, trip_id ORDER BY arrival_time, stop_id)
)
SELECT route_id, from_stop_id, to_stop_id, count(*) AS run_count, avg(seconds) AS avg_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM runs
WHERE from_stop_id IS NOT NULL
GROUP BY ALL
