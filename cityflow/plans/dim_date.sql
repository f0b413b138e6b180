-- Hourly calendar from 2024-01-01 00:00 to 2026-12-31 23:00 inclusive.
SELECT
    ts AS date_hour,
    CAST(ts AS DATE) AS date,
    CAST(hour(ts) AS BIGINT) AS hour,
    strftime(ts, '%A') AS day_of_week,
    CAST(isodow(ts) AS BIGINT) AS day_of_week_num,
    isodow(ts) >= 6 AS is_weekend,
    CAST(month(ts) AS BIGINT) AS month,
    CAST(year(ts) AS BIGINT) AS year,
    (hour(ts) BETWEEN 7 AND 9) OR (hour(ts) BETWEEN 16 AND 19) AS is_rush_hour
FROM (SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2026-12-31 23:00:00', INTERVAL 1 HOUR)) AS ts)
