-- Landed files that cannot be stored as envelopes: invalid UTF-8, empty, or not exactly one JSON value.
WITH files AS (
    SELECT path, length, regexp_extract(path, 'landing/([^/]+)/', 1) AS feed, try(decode(content)) AS text
    FROM landed_files
),
classified AS (
    SELECT *, CASE WHEN starts_with(text, chr(65279)) THEN substr(text, 2) ELSE text END AS raw_data FROM files
)
SELECT path, feed,
       CASE WHEN text IS NULL THEN 'invalid_utf8'
            WHEN regexp_full_match(raw_data, '[ \t\n\r]*') THEN 'empty'
            ELSE 'invalid_json' END AS reason,
       length
FROM classified
WHERE text IS NULL
   OR regexp_full_match(raw_data, '[ \t\n\r]*')
   OR NOT json_valid(raw_data)
   OR regexp_matches(raw_data, '(^|[\[:,\s])(NaN|-?Infinity)\s*([\],}]|$)')
