WITH
-- include: measure_figures
SELECT reading_id, visibility, wind_max, rain, pm25 FROM (
-- include: measures_as_columns
    FROM (SELECT *, logged AS y FROM figures) GROUP BY row_id
)
