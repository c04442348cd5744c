WITH
-- include: gauges
,
figures AS (
-- include: column_figures
    FROM gauges WHERE place <= 27
)
SELECT inspection_id, NOT bool_or(x IS NULL OR out_of_bounds) AS kept,
    min(column_name) FILTER (x IS NULL OR out_of_bounds) AS dropped_by
FROM figures GROUP BY inspection_id
