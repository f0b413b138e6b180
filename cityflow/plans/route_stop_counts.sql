-- uses: stg_transit
-- Observations of each route at each stop, ranked within the stop.
WITH counts AS (
    SELECT stop_id, route_id, CAST(count(*) AS BIGINT) AS observation_count
    FROM stg_transit
    WHERE stop_id IS NOT NULL AND route_id IS NOT NULL
    GROUP BY stop_id, route_id
)
SELECT stop_id, route_id, observation_count,
       CAST(row_number() OVER (PARTITION BY stop_id ORDER BY observation_count DESC, route_id ASC) AS INTEGER) AS route_rank
FROM counts
