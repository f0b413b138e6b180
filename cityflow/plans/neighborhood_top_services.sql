-- uses: stg_incidents
-- The three most requested services per neighborhood, ties by service name.
WITH counts AS (
    SELECT neighborhood, service_name, CAST(count(*) AS BIGINT) AS request_count
    FROM stg_incidents
    WHERE neighborhood IS NOT NULL AND service_name IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY neighborhood ORDER BY request_count DESC, service_name ASC) AS INTEGER) AS rank
    FROM counts
)
SELECT neighborhood, rank, service_name, request_count FROM ranked WHERE rank <= 3
