-- uses: stg_incidents
-- Requests made within 24 hours before 2026-03-10 02:00 UTC, the first 50,000 in id order.
SELECT * FROM stg_incidents
WHERE requested_datetime >= TIMESTAMP '2026-03-09 02:00:00'
ORDER BY service_request_id
LIMIT 50000
