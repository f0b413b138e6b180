-- Records per distinct incident pull, flagging empty pulls and pulls at the 50,000 cap.
WITH env AS (
    SELECT DISTINCT timezone('UTC', ingested_at) AS ingested_at, source, raw_data FROM incidents_raw
),
counted AS (
    SELECT ingested_at, source,
           CASE WHEN json_type(raw_data) = 'ARRAY' THEN CAST(json_array_length(raw_data) AS BIGINT) END AS record_count
    FROM env
)
SELECT ingested_at, source, record_count, record_count = 0 AS is_empty, record_count = 50000 AS maybe_truncated
FROM counted
