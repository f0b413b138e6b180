-- Distinct file contents held by two or more landed files.
SELECT sha256(content) AS content_sha256, CAST(count(*) AS BIGINT) AS file_count, list_sort(list(path)) AS paths,
       timezone('UTC', min(modification_time)) AS first_modified, timezone('UTC', max(modification_time)) AS last_modified,
       max(length) AS length
FROM landed_files
GROUP BY content
HAVING count(*) >= 2
