-- uses: stg_transit
-- Each observed route with its first and last report time.
SELECT route_id, min(recorded_at) AS first_seen, max(recorded_at) AS last_seen
FROM stg_transit
WHERE route_id IS NOT NULL
GROUP BY route_id
