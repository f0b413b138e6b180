-- uses: landing_rejects, shared/transit_raw, shared/weather_raw, shared/incidents_raw, build_warehouse
-- Rows per table once all landed files are loaded; the models read the loaded files as raw tables.
SELECT 'landing_rejects' AS table_name, count(*) AS row_count FROM landing_rejects
UNION ALL SELECT 'transit_raw', count(*) FROM transit_raw
UNION ALL SELECT 'weather_raw', count(*) FROM weather_raw
UNION ALL SELECT 'incidents_raw', count(*) FROM incidents_raw
UNION ALL SELECT table_name, row_count FROM build_warehouse
