WITH
-- include: measure_figures
SELECT measured_at::DATE AS measured_on, count(DISTINCT row_id) AS row_count,
    row_count - count(DISTINCT reading_id) AS duplicate_rows, count(*) - count(x) AS missing_cells,
    count(*) FILTER (out_of_bounds) AS outlier_cells
FROM figures JOIN readings USING (row_id, reading_id) WHERE measured_at IS NOT NULL GROUP BY measured_on
