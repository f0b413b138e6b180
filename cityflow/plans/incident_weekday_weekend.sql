-- uses: stg_incidents, dim_date
-- Requests per neighborhood on weekdays against weekends, through the calendar's hour-0 rows.
SELECT
    i.neighborhood,
    d.is_weekend,
    CAST(count(*) AS BIGINT) AS incident_count,
    CAST(count(DISTINCT d.date) AS BIGINT) AS active_days,
    count(*) / count(DISTINCT d.date) AS avg_per_active_day
FROM stg_incidents i JOIN dim_date d ON d.hour = 0 AND d.date = CAST(i.requested_datetime AS DATE)
WHERE i.neighborhood IS NOT NULL
GROUP BY 1, 2
