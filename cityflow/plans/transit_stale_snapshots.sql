-- Distinct transit pulls whose header time is not newer than one stored strictly earlier.
WITH env AS (
    SELECT DISTINCT timezone('UTC', ingested_at) AS ingested_at, raw_data FROM transit_raw
),
headers AS (
    SELECT ingested_at, raw_data, make_timestamp(CAST(trim(json_extract_string(raw_data, '$.Header.Timestamp')) AS BIGINT) * 1000000) AS header_time
    FROM env
    WHERE json_type(raw_data, '$.Header.Timestamp') NOT IN ('OBJECT', 'ARRAY')
      AND regexp_full_match(json_extract_string(raw_data, '$.Header.Timestamp'), '\s*[+-]?[0-9]+\s*')
),
instants AS (
    SELECT ingested_at, max(header_time) AS h FROM headers GROUP BY ingested_at
),
prior AS (
    SELECT ingested_at, max(h) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_header_time
    FROM instants
)
SELECT h.ingested_at, h.header_time, p.prior_max_header_time,
       CAST(epoch(p.prior_max_header_time) - epoch(h.header_time) AS BIGINT) AS staleness_seconds
FROM headers h JOIN prior p USING (ingested_at)
WHERE h.header_time <= p.prior_max_header_time
