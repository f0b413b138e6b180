-- Recursive walk over the JSON text: one row per value, then one per source, path and kind.
WITH RECURSIVE envelopes AS (
    SELECT row_number() OVER () AS id, *
    FROM (SELECT * FROM transit_raw UNION SELECT * FROM weather_raw UNION SELECT * FROM incidents_raw)
),
walk AS (
    SELECT id, '$' AS path, raw_data::JSON AS v FROM envelopes
    UNION ALL
    SELECT w.id, CASE json_type(w.v) WHEN 'ARRAY' THEN w.path || '[]' ELSE w.path || '.' || e.key END, e.value
    FROM walk AS w, json_each(w.v) AS e
    WHERE json_type(w.v) IN ('OBJECT', 'ARRAY')
),
held AS (
    SELECT DISTINCT id, path,
        CASE json_type(v)
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
    FROM walk
)
SELECT source, path, kind, count(*) AS payload_count,
    (SELECT count(*) FROM envelopes AS a WHERE a.source = e.source) - count(*) AS missing_count,
    min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at
FROM held JOIN envelopes AS e USING (id)
GROUP BY source, path, kind
