-- Freshness of each distinct transit pull with an entity array: header time, lag and counts.
WITH env AS (
    SELECT DISTINCT timezone('UTC', ingested_at) AS ingested_at, raw_data FROM transit_raw
    WHERE json_type(raw_data, '$.Entities') = 'ARRAY'
),
objects AS (
    SELECT
        env.ingested_at, env.raw_data,
        CASE WHEN json_type(e.value, '$.TripUpdate.Timestamp') NOT IN ('OBJECT', 'ARRAY')
              AND regexp_full_match(json_extract_string(e.value, '$.TripUpdate.Timestamp'), '\s*[+-]?[0-9]+\s*')
             THEN CAST(trim(json_extract_string(e.value, '$.TripUpdate.Timestamp')) AS BIGINT) END AS report_ts,
        CASE WHEN json_type(e.value, '$.TripUpdate.StopTimeUpdates') = 'ARRAY'
             THEN json_array_length(e.value, '$.TripUpdate.StopTimeUpdates') ELSE 0 END AS updates
    FROM env, json_each(env.raw_data, '$.Entities') e
    WHERE json_type(e.value) = 'OBJECT'
),
per_envelope AS (
    SELECT ingested_at, raw_data, count(*) AS object_entity_count, sum(updates) AS stop_update_count,
           min(report_ts) AS oldest, max(report_ts) AS newest
    FROM objects
    GROUP BY ingested_at, raw_data
),
headers AS (
    SELECT ingested_at, raw_data, json_array_length(raw_data, '$.Entities') AS entity_count,
           CASE WHEN json_type(raw_data, '$.Header.Timestamp') NOT IN ('OBJECT', 'ARRAY')
                 AND regexp_full_match(json_extract_string(raw_data, '$.Header.Timestamp'), '\s*[+-]?[0-9]+\s*')
                THEN CAST(trim(json_extract_string(raw_data, '$.Header.Timestamp')) AS BIGINT) END AS header_ts
    FROM env
)
SELECT
    h.ingested_at,
    make_timestamp(h.header_ts * 1000000) AS header_time,
    CAST(floor((epoch_us(h.ingested_at) - h.header_ts * 1000000) / 1000000.0) AS BIGINT) AS lag_seconds,
    CAST(h.entity_count AS BIGINT) AS entity_count,
    CAST(coalesce(p.object_entity_count, 0) AS BIGINT) AS object_entity_count,
    CAST(coalesce(p.stop_update_count, 0) AS BIGINT) AS stop_update_count,
    make_timestamp(p.oldest * 1000000) AS oldest_report_time,
    make_timestamp(p.newest * 1000000) AS newest_report_time
FROM headers h LEFT JOIN per_envelope p USING (ingested_at, raw_data)
