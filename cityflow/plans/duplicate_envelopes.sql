-- Payload texts stored in more than one envelope row, per raw table.
WITH env AS (
    SELECT source, raw_data, timezone('UTC', ingested_at) AS ingested_at FROM transit_raw
    UNION ALL SELECT source, raw_data, timezone('UTC', ingested_at) FROM weather_raw
    UNION ALL SELECT source, raw_data, timezone('UTC', ingested_at) FROM incidents_raw
)
SELECT source, sha256(raw_data) AS payload_sha256, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT ingested_at) AS BIGINT) AS ingest_times,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM env
GROUP BY source, raw_data
HAVING count(*) > 1
