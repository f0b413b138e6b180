-- uses: ingest_landed_files
-- The raw table incidents_raw as loaded from landed files.
SELECT timezone('UTC', ingested_at) AS ingested_at, source, raw_data FROM ingest_landed_files WHERE source = 'sf_311'
