-- Landed files accepted as raw envelopes: decoded text without one leading byte-order mark.
WITH files AS (
    SELECT path, timezone('UTC', modification_time) AS ingested_at,
           regexp_extract(path, 'landing/([^/]+)/', 1) AS feed, try(decode(content)) AS text
    FROM landed_files
),
classified AS (
    SELECT *, CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS raw_data FROM files
)
SELECT path,
       CASE feed WHEN 'weather' THEN 'open_meteo' WHEN 'transit' THEN '511_transit' WHEN 'incidents' THEN 'sf_311' END AS source,
       ingested_at, raw_data
FROM classified
WHERE text IS NOT NULL
  AND NOT regexp_full_match(raw_data, '[ \t\n\r]*')
  AND json_valid(raw_data)
  AND NOT regexp_matches(raw_data, '(^|[\[:,\s])(NaN|-?Infinity)\s*([\],}]|$)')
