-- uses: stg_weather, stg_transit, stg_incidents, dim_date, dim_route, dim_stop, dim_neighborhood, fact_transit_performance, fact_incident_trends
-- The 22 column assertions: not-null failures are NULL rows; unique failures are repeated values.
WITH results AS (
    SELECT 'stg_weather' AS model, 'recorded_at' AS column_name, 'not_null' AS rule, count_if(recorded_at IS NULL) AS failures FROM stg_weather
    UNION ALL SELECT 'stg_weather', 'temperature_c', 'not_null', count_if(temperature_c IS NULL) FROM stg_weather
    UNION ALL SELECT 'stg_transit', 'trip_id', 'not_null', count_if(trip_id IS NULL) FROM stg_transit
    UNION ALL SELECT 'stg_transit', 'route_id', 'not_null', count_if(route_id IS NULL) FROM stg_transit
    UNION ALL SELECT 'stg_transit', 'stop_id', 'not_null', count_if(stop_id IS NULL) FROM stg_transit
    UNION ALL SELECT 'stg_incidents', 'service_request_id', 'not_null', count_if(service_request_id IS NULL) FROM stg_incidents
    UNION ALL SELECT 'stg_incidents', 'requested_datetime', 'not_null', count_if(requested_datetime IS NULL) FROM stg_incidents
    UNION ALL SELECT 'stg_incidents', 'status', 'not_null', count_if(status IS NULL) FROM stg_incidents
    UNION ALL SELECT 'dim_date', 'date_hour', 'not_null', count_if(date_hour IS NULL) FROM dim_date
    UNION ALL SELECT 'dim_route', 'route_id', 'not_null', count_if(route_id IS NULL) FROM dim_route
    UNION ALL SELECT 'dim_stop', 'stop_id', 'not_null', count_if(stop_id IS NULL) FROM dim_stop
    UNION ALL SELECT 'dim_neighborhood', 'neighborhood', 'not_null', count_if(neighborhood IS NULL) FROM dim_neighborhood
    UNION ALL SELECT 'fact_transit_performance', 'date_hour', 'not_null', count_if(date_hour IS NULL) FROM fact_transit_performance
    UNION ALL SELECT 'fact_transit_performance', 'route_id', 'not_null', count_if(route_id IS NULL) FROM fact_transit_performance
    UNION ALL SELECT 'fact_incident_trends', 'date', 'not_null', count_if(date IS NULL) FROM fact_incident_trends
    UNION ALL SELECT 'fact_incident_trends', 'neighborhood', 'not_null', count_if(neighborhood IS NULL) FROM fact_incident_trends
    UNION ALL SELECT 'fact_incident_trends', 'service_name', 'not_null', count_if(service_name IS NULL) FROM fact_incident_trends
    UNION ALL SELECT 'stg_incidents', 'service_request_id', 'unique', count(*) FROM (SELECT service_request_id FROM stg_incidents WHERE service_request_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_date', 'date_hour', 'unique', count(*) FROM (SELECT date_hour FROM dim_date WHERE date_hour IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_route', 'route_id', 'unique', count(*) FROM (SELECT route_id FROM dim_route WHERE route_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_stop', 'stop_id', 'unique', count(*) FROM (SELECT stop_id FROM dim_stop WHERE stop_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_neighborhood', 'neighborhood', 'unique', count(*) FROM (SELECT neighborhood FROM dim_neighborhood WHERE neighborhood IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
)
SELECT model, column_name, rule, CAST(coalesce(failures, 0) AS BIGINT) AS failures, coalesce(failures, 0) = 0 AS passed FROM results
