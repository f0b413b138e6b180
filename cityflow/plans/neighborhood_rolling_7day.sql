-- uses: stg_incidents
-- Daily request counts per neighborhood with a trailing seven-day total.
WITH daily AS (
    SELECT neighborhood, CAST(requested_datetime AS DATE) AS date, CAST(count(*) AS BIGINT) AS daily_count
    FROM stg_incidents
    WHERE neighborhood IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.neighborhood, a.date, a.daily_count, CAST(sum(b.daily_count) AS BIGINT) AS rolling_7day_count
FROM daily a JOIN daily b
  ON a.neighborhood = b.neighborhood AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY 1, 2, 3
