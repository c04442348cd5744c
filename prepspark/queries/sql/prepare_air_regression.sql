WITH
-- include: measure_figures
,
filled AS (
-- include: column_figures
    FROM (SELECT row_id, reading_id, column_name, coalesce(x, med) AS x FROM figures)
),
kept AS (
-- include: column_figures
    FROM (
        SELECT row_id, reading_id, column_name, if(column_name = 'wind_speed', clipped, x) AS x FROM filled
        WHERE row_id NOT IN (
            SELECT row_id FROM filled WHERE column_name IN ('temp_avg', 'pressure') AND (out_of_bounds OR x IS NULL))
    )
),
treated AS (
-- include: column_figures
    FROM (SELECT row_id, reading_id, column_name, if(column_name = 'rain', logged, x) AS x FROM kept)
),
scaled AS (
    SELECT *, CASE
        WHEN column_name IN ('temp_avg', 'pressure') THEN standardised
        WHEN column_name IN ('humidity', 'rain') THEN ranged
        WHEN column_name IN ('visibility', 'wind_speed') THEN robust
        ELSE x
    END AS y
    FROM treated
)
SELECT reading_id, temp_avg, pressure, humidity, visibility, wind_speed, rain, pm25 FROM (
-- include: measures_as_columns
    FROM scaled GROUP BY row_id
)
