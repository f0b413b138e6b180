-- Daily stored responses per feed: rows, distinct payloads and UTF-8 bytes.
WITH env AS (
    SELECT source, raw_data, timezone('UTC', ingested_at) AS ingested_at FROM transit_raw
    UNION ALL SELECT source, raw_data, timezone('UTC', ingested_at) FROM weather_raw
    UNION ALL SELECT source, raw_data, timezone('UTC', ingested_at) FROM incidents_raw
)
SELECT source, CAST(ingested_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS envelope_rows,
       CAST(count(DISTINCT raw_data) AS BIGINT) AS distinct_payloads,
       CAST(sum(octet_length(encode(raw_data))) AS BIGINT) AS total_bytes,
       CAST(max(octet_length(encode(raw_data))) AS BIGINT) AS max_bytes
FROM env
GROUP BY 1, 2
