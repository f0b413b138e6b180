-- uses: stg_incidents
-- Per neighborhood: mean known coordinates and request count.
SELECT neighborhood, avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude,
       CAST(count(*) AS BIGINT) AS incident_count
FROM stg_incidents
WHERE neighborhood IS NOT NULL
GROUP BY neighborhood
