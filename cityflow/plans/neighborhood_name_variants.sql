-- uses: stg_incidents
-- Neighborhood texts that differ only in Unicode composition (NFC).
WITH names AS (
    SELECT neighborhood, nfc_normalize(neighborhood) AS normalized, CAST(count(*) AS BIGINT) AS request_count
    FROM stg_incidents
    WHERE neighborhood IS NOT NULL
    GROUP BY neighborhood
)
SELECT neighborhood, normalized, request_count,
       CAST(count(*) OVER (PARTITION BY normalized) AS BIGINT) AS variant_count
FROM names
QUALIFY count(*) OVER (PARTITION BY normalized) > 1
