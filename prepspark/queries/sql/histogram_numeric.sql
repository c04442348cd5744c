WITH
-- include: measures
,
charted AS (SELECT column_name, 'raw' AS phase, x, 1 AS weight FROM measures),
-- include: histograms
SELECT * EXCLUDE (phase) FROM histograms
