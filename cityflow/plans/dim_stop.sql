-- uses: stg_transit
-- One row per stop: the route seen there most often, and when the stop was first and last reported.
SELECT stop_id, first(route_id ORDER BY route_id IS NULL, seen DESC, route_id) AS route_id, min(since) AS first_seen, max(until) AS last_seen
FROM (
    SELECT stop_id, route_id, count(*) AS seen, min(recorded_at) AS since, max(recorded_at) AS until
    FROM stg_transit WHERE stop_id IS NOT NULL GROUP BY ALL
)
GROUP BY stop_id
