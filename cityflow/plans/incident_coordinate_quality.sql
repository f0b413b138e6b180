-- uses: stg_incidents
-- Share of requests per neighborhood with both coordinates.
SELECT
    neighborhood,
    CAST(count(*) AS BIGINT) AS request_count,
    CAST(count_if(latitude IS NULL) AS BIGINT) AS missing_latitude,
    CAST(count_if(longitude IS NULL) AS BIGINT) AS missing_longitude,
    CAST(count_if(latitude IS NOT NULL AND longitude IS NOT NULL) AS BIGINT) AS located_count,
    ((CAST(count_if(latitude IS NOT NULL AND longitude IS NOT NULL) AS BIGINT) * 20000 + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS located_pct
FROM stg_incidents
GROUP BY neighborhood
