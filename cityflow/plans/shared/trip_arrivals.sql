-- One arrival per route, stop, start date and trip, from the newest report and pull.
WITH entities AS (
    SELECT timezone('UTC', r.ingested_at) AS ingested_at, e.value AS e
    FROM transit_raw r, json_each(r.raw_data, '$.Entities') e
    WHERE json_type(r.raw_data, '$.Entities') = 'ARRAY' AND json_type(e.value) = 'OBJECT'
),
updates AS (
    SELECT ingested_at, e ->> '$.TripUpdate.Trip.TripId' AS trip_id, e ->> '$.TripUpdate.Trip.RouteId' AS route_id,
        e ->> '$.TripUpdate.Trip.StartDate' AS start_date, CAST(e ->> '$.TripUpdate.Timestamp' AS BIGINT) AS recorded_at,
        u.value ->> '$.StopId' AS stop_id, TRY_CAST(CASE WHEN regexp_full_match(u.value ->> '$.Arrival.Time', '\s*[+-]?[0-9]+\s*') THEN u.value ->> '$.Arrival.Time' END AS BIGINT) AS arrival_time
    FROM entities, json_each(e, '$.TripUpdate.StopTimeUpdates') u
    WHERE json_type(e, '$.TripUpdate.StopTimeUpdates') = 'ARRAY'
)
SELECT route_id, stop_id, start_date, trip_id, arrival_time
FROM updates
WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL AND arrival_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY route_id, stop_id, start_date, trip_id ORDER BY recorded_at DESC NULLS LAST, ingested_at DESC, arrival_time) = 1
