-- uses: transit_update_versions, stg_transit
-- Stop updates whose arrival delay changed between pulls under the same report time.
WITH grouped AS (
    SELECT trip_id, stop_id, recorded_at,
           CAST(count(DISTINCT ingested_at) AS BIGINT) AS version_count,
           CAST(count(DISTINCT arrival_delay_seconds) AS BIGINT) AS distinct_delays,
           min(arrival_delay_seconds) AS min_delay, max(arrival_delay_seconds) AS max_delay
    FROM transit_update_versions
    GROUP BY 1, 2, 3
    HAVING count(DISTINCT arrival_delay_seconds) >= 2
)
SELECT g.trip_id, g.stop_id, g.recorded_at, g.version_count, g.distinct_delays, g.min_delay, g.max_delay,
       s.arrival_delay_seconds AS latest_delay
FROM grouped g LEFT JOIN stg_transit s
  ON g.trip_id IS NOT DISTINCT FROM s.trip_id AND g.stop_id IS NOT DISTINCT FROM s.stop_id
 AND g.recorded_at IS NOT DISTINCT FROM s.recorded_at
