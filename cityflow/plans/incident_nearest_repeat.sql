-- uses: stg_incidents
-- Every pair of requests for one service within a day, then the nearest per request.
WITH located AS (
    SELECT *, radians(latitude) AS lat, radians(longitude) AS lon FROM stg_incidents
    WHERE service_name IS NOT NULL AND requested_datetime IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
    SELECT a.service_request_id, b.service_request_id AS nearest_request_id,
        2 * 6371008.8 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))) AS distance_m,
        epoch_us(a.requested_datetime - b.requested_datetime) / 3600000000 AS hours_apart
    FROM located AS a
    JOIN located AS b ON a.service_name = b.service_name
        AND b.requested_datetime BETWEEN a.requested_datetime - INTERVAL 24 HOUR AND a.requested_datetime
        AND (b.requested_datetime < a.requested_datetime OR b.service_request_id < a.service_request_id)
)
SELECT service_request_id, nearest_request_id, distance_m, hours_apart
FROM pairs
QUALIFY row_number() OVER (PARTITION BY service_request_id ORDER BY round(distance_m, 4), nearest_request_id) = 1
