-- uses: stg_incidents, incident_status_history
-- Hours from request to the first pull that saw it closed, per neighborhood and service.
WITH rows AS (
    SELECT s.neighborhood, s.service_name, h.first_closed_seen_at,
           (epoch_us(h.first_closed_seen_at) - epoch_us(s.requested_datetime)) / 3600000000.0::DOUBLE AS hours
    FROM stg_incidents s JOIN incident_status_history h USING (service_request_id)
    WHERE s.neighborhood IS NOT NULL AND s.service_name IS NOT NULL
)
SELECT neighborhood, service_name, CAST(count(*) AS BIGINT) AS request_count,
       CAST(count(first_closed_seen_at) AS BIGINT) AS closed_seen_count,
       avg(hours) AS avg_hours_to_closed_seen, max(hours) AS max_hours_to_closed_seen
FROM rows
GROUP BY 1, 2
