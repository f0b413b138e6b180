-- uses: stg_transit
-- Staged transit rows whose route is unknown.
SELECT * FROM stg_transit WHERE route_id IS NULL
