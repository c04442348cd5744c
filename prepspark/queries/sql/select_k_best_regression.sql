WITH
-- include: gauges
,
paired AS (
    SELECT inspection_id, column_name AS feature, x, service_hours AS y FROM complete_gauges
        WHERE service_hours IS NOT NULL
),
-- include: regression
SELECT inspection_id, list(feature ORDER BY feature) AS selected, list(x ORDER BY feature) AS features,
    y AS service_hours
FROM paired JOIN ranked USING (feature) WHERE place <= 8 GROUP BY inspection_id, y
