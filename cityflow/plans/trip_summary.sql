-- uses: stg_transit
-- One row per trip: most observed route, reporting span, stops and delays.
WITH route_counts AS (
    SELECT trip_id, route_id, count(*) AS n FROM stg_transit WHERE route_id IS NOT NULL GROUP BY trip_id, route_id
),
best AS (
    SELECT trip_id, route_id
    FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY n DESC, route_id ASC) AS rn FROM route_counts)
    WHERE rn = 1
),
agg AS (
    SELECT trip_id, min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at,
           CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT stop_id) AS BIGINT) AS stop_count,
           CAST(count(arrival_delay_seconds) AS BIGINT) AS delay_count,
           avg(arrival_delay_seconds) AS avg_delay_seconds, max(arrival_delay_seconds) AS max_delay_seconds
    FROM stg_transit
    GROUP BY trip_id
)
SELECT a.trip_id, b.route_id, a.first_recorded_at, a.last_recorded_at, a.row_count, a.stop_count,
       a.delay_count, a.avg_delay_seconds, a.max_delay_seconds
FROM agg a LEFT JOIN best b USING (trip_id)
