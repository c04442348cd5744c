WITH
-- include: measure_figures
-- include: measures_as_columns
FROM (SELECT *, robust AS y FROM figures) GROUP BY row_id
