-- Staged transit stop updates: one row per (trip_id, stop_id, recorded_at), newest pull wins.
WITH entities AS (
    SELECT timezone('UTC', r.ingested_at) AS ingested_at, e.value AS e
    FROM transit_raw r, json_each(r.raw_data, '$.Entities') e
    WHERE json_type(r.raw_data, '$.Entities') = 'ARRAY' AND json_type(e.value) = 'OBJECT'
),
trips AS (
    SELECT
        ingested_at,
        CASE WHEN json_type(e, '$.TripUpdate.Trip.TripId') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(e, '$.TripUpdate.Trip.TripId') END AS trip_id,
        CASE WHEN json_type(e, '$.TripUpdate.Trip.RouteId') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(e, '$.TripUpdate.Trip.RouteId') END AS route_id,
        make_timestamp(CAST(CASE WHEN json_type(e, '$.TripUpdate.Timestamp') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(e, '$.TripUpdate.Timestamp') END AS BIGINT) * 1000000) AS recorded_at,
        e
    FROM entities
),
updates AS (
    SELECT
        t.trip_id,
        t.route_id,
        CASE WHEN json_type(u.value, '$.StopId') IN ('OBJECT', 'ARRAY') THEN NULL
             ELSE json_extract_string(u.value, '$.StopId') END AS stop_id,
        json_extract_string(u.value, '$.Arrival.Delay') AS arrival_text,
        json_type(u.value, '$.Arrival.Delay') AS arrival_kind,
        json_extract_string(u.value, '$.Departure.Delay') AS departure_text,
        json_type(u.value, '$.Departure.Delay') AS departure_kind,
        t.recorded_at,
        t.ingested_at
    FROM trips t, json_each(t.e, '$.TripUpdate.StopTimeUpdates') u
    WHERE t.trip_id IS NOT NULL AND json_type(t.e, '$.TripUpdate.StopTimeUpdates') = 'ARRAY'
),
typed AS (
    SELECT
        trip_id,
        route_id,
        stop_id,
        CASE WHEN arrival_kind NOT IN ('OBJECT', 'ARRAY') AND regexp_full_match(arrival_text, '\s*[+-]?[0-9]+\s*')
             THEN CAST(trim(arrival_text) AS BIGINT) END AS arrival_delay_seconds,
        CASE WHEN departure_kind NOT IN ('OBJECT', 'ARRAY') AND regexp_full_match(departure_text, '\s*[+-]?[0-9]+\s*')
             THEN CAST(trim(departure_text) AS BIGINT) END AS departure_delay_seconds,
        recorded_at,
        ingested_at
    FROM updates
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY trip_id, stop_id, recorded_at
        ORDER BY ingested_at DESC NULLS LAST, route_id ASC NULLS LAST,
                 arrival_delay_seconds ASC NULLS LAST, departure_delay_seconds ASC NULLS LAST
    ) AS rn
    FROM typed
)
SELECT trip_id, route_id, stop_id, arrival_delay_seconds, departure_delay_seconds, recorded_at, ingested_at
FROM ranked
WHERE rn = 1
