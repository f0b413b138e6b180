-- uses: stg_weather, stg_transit, stg_incidents
-- City days straight from the staged records: delays are averaged over stop updates.
WITH transit AS (
    SELECT CAST(recorded_at AS DATE) AS date, count(*) AS n, avg(arrival_delay_seconds) AS delay
    FROM stg_transit WHERE arrival_delay_seconds IS NOT NULL GROUP BY 1
),
requests AS (SELECT CAST(requested_datetime AS DATE) AS date, count(*) AS n FROM stg_incidents WHERE neighborhood IS NOT NULL GROUP BY 1),
rain AS (SELECT CAST(recorded_at AS DATE) AS date, sum(precipitation_mm) AS mm FROM stg_weather GROUP BY 1)
SELECT date, dayname(date) AS day_of_week, coalesce(t.n, 0) AS stop_update_count, t.delay AS avg_delay_seconds,
    coalesce(r.n, 0) AS incident_count, w.mm AS precipitation_mm
FROM transit AS t FULL JOIN requests AS r USING (date) LEFT JOIN rain AS w USING (date)
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
