-- uses: stg_incidents, incident_status_history
-- Share of requests per agency and service that were seen closed within 72 hours, of those that had the time.
WITH judged AS (
    SELECT s.agency_responsible, s.service_name, h.first_closed_seen_at, s.requested_datetime + INTERVAL 72 HOUR AS window_end,
           coalesce(s.requested_datetime + INTERVAL 72 HOUR <= (SELECT max(ingested_at) FROM incidents_raw), false) AS due
    FROM stg_incidents s JOIN incident_status_history h USING (service_request_id)
)
SELECT agency_responsible, service_name, CAST(count(*) AS BIGINT) AS request_count,
       CAST(count(*) FILTER (due) AS BIGINT) AS due_count,
       CAST(count(*) FILTER (due AND first_closed_seen_at <= window_end) AS BIGINT) AS met_count,
       count(*) FILTER (due AND first_closed_seen_at <= window_end) / nullif(count(*) FILTER (due), 0)::DOUBLE AS met_share
FROM judged
GROUP BY 1, 2
