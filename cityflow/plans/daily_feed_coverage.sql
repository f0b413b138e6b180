-- uses: stg_weather, stg_transit, stg_incidents
-- Per day from 2026-03-01 to 2026-03-23, how much each feed delivered; 0 where nothing came.
WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-03-23', INTERVAL 1 DAY)) AS DATE) AS date
),
wh AS (SELECT CAST(recorded_at AS DATE) AS date, count(*) AS n FROM stg_weather GROUP BY 1),
tu AS (SELECT CAST(recorded_at AS DATE) AS date, count(*) AS n FROM stg_transit GROUP BY 1),
ir AS (SELECT CAST(requested_datetime AS DATE) AS date, count(*) AS n FROM stg_incidents GROUP BY 1),
wp AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS date, count(*) AS n FROM (SELECT DISTINCT ingested_at, raw_data FROM weather_raw) GROUP BY 1),
tp AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS date, count(*) AS n FROM (SELECT DISTINCT ingested_at, raw_data FROM transit_raw) GROUP BY 1),
ip AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS date, count(*) AS n FROM (SELECT DISTINCT ingested_at, raw_data FROM incidents_raw) GROUP BY 1)
SELECT d.date,
       CAST(coalesce(wh.n, 0) AS BIGINT) AS weather_hours,
       CAST(coalesce(tu.n, 0) AS BIGINT) AS transit_updates,
       CAST(coalesce(ir.n, 0) AS BIGINT) AS incident_requests,
       CAST(coalesce(wp.n, 0) AS BIGINT) AS weather_pulls,
       CAST(coalesce(tp.n, 0) AS BIGINT) AS transit_pulls,
       CAST(coalesce(ip.n, 0) AS BIGINT) AS incident_pulls
FROM days d
LEFT JOIN wh USING (date) LEFT JOIN tu USING (date) LEFT JOIN ir USING (date)
LEFT JOIN wp USING (date) LEFT JOIN tp USING (date) LEFT JOIN ip USING (date)
