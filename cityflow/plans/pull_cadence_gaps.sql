-- Gaps between consecutive distinct pull times longer than the feed's cadence plus grace.
WITH times AS (
    SELECT DISTINCT source, timezone('UTC', ingested_at) AS t FROM transit_raw
    UNION SELECT DISTINCT source, timezone('UTC', ingested_at) FROM weather_raw
    UNION SELECT DISTINCT source, timezone('UTC', ingested_at) FROM incidents_raw
),
pairs AS (
    SELECT source, t AS gap_start, lead(t) OVER (PARTITION BY source ORDER BY t) AS gap_end FROM times
),
limits AS (
    SELECT * FROM (VALUES ('open_meteo', 15, 5), ('511_transit', 15, 5), ('sf_311', 1440, 120)) v(source, cadence, grace)
),
gaps AS (
    SELECT p.source, p.gap_start, p.gap_end,
           (epoch_us(p.gap_end) - epoch_us(p.gap_start)) / 60000000.0::DOUBLE AS gap_minutes, l.cadence, l.grace
    FROM pairs p JOIN limits l USING (source)
    WHERE p.gap_end IS NOT NULL
)
SELECT source, gap_start, gap_end, gap_minutes, CAST(floor(gap_minutes / cadence) - 1 AS BIGINT) AS missed_polls
FROM gaps
WHERE gap_minutes > cadence + grace
