-- uses: dim_date, dim_route, dim_stop, dim_neighborhood, fact_transit_performance, fact_incident_trends
-- Rows written per warehouse table by a full rebuild.
SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_date
UNION ALL SELECT 'dim_route', CAST(count(*) AS BIGINT) FROM dim_route
UNION ALL SELECT 'dim_stop', CAST(count(*) AS BIGINT) FROM dim_stop
UNION ALL SELECT 'dim_neighborhood', CAST(count(*) AS BIGINT) FROM dim_neighborhood
UNION ALL SELECT 'fact_transit_performance', CAST(count(*) AS BIGINT) FROM fact_transit_performance
UNION ALL SELECT 'fact_incident_trends', CAST(count(*) AS BIGINT) FROM fact_incident_trends
