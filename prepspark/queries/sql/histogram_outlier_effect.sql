WITH
-- include: measure_figures
,
charted AS (
    SELECT column_name, unnest(['before', 'after']) AS phase, unnest([x, clipped]) AS x, 1 AS weight FROM figures
    WHERE place IN (SELECT DISTINCT place FROM figures WHERE is_outlier ORDER BY place LIMIT 4)
),
-- include: histograms
SELECT * FROM histograms
