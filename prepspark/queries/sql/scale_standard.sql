WITH
-- include: gauges
,
figures AS (
-- include: column_figures
    FROM gauges
)
SELECT inspection_id, list(standardised ORDER BY place) AS features FROM figures GROUP BY inspection_id
