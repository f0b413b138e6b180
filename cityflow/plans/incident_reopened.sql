-- uses: incident_scd2, stg_incidents
-- Requests seen closed and later seen with a known, non-closed status again.
WITH known AS (
    SELECT service_request_id, valid_from, lower(status) = 'closed' AS closed,
           lag(lower(status) = 'closed') OVER (PARTITION BY service_request_id ORDER BY valid_from) AS prev_closed
    FROM incident_scd2
    WHERE status IS NOT NULL
),
agg AS (
    SELECT service_request_id,
           min(CASE WHEN closed THEN valid_from END) AS closed_at,
           min(CASE WHEN NOT closed AND coalesce(prev_closed, false) THEN valid_from END) AS reopened_at,
           CAST(count_if(NOT closed AND coalesce(prev_closed, false)) AS BIGINT) AS reopen_count
    FROM known
    GROUP BY service_request_id
)
SELECT a.service_request_id, a.closed_at, a.reopened_at, a.reopen_count, s.status AS current_status
FROM agg a LEFT JOIN stg_incidents s USING (service_request_id)
WHERE a.reopen_count > 0
