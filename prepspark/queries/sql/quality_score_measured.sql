WITH
-- include: measure_figures
,
imputed AS (
-- include: column_figures
    FROM (SELECT column_name, coalesce(x, med) AS x FROM figures)
),
treated AS (
-- include: column_figures
    FROM (
        SELECT column_name, CASE
            WHEN column_name IN ('temp_avg', 'pressure', 'rain') THEN clipped
            WHEN column_name IN ('wind_max', 'pm25') THEN logged
            ELSE x
        END AS x
        FROM imputed
    )
)
SELECT phase, count(*) - count(x) AS missing_cells, count_if(out_of_bounds)::BIGINT AS outliers,
    ((500 * count(x) + count(*)) // (2 * count(*)) * 0.1)::DECIMAL(4, 1) AS completeness,
    ((500 * greatest(all_rows - outliers, 0) + all_rows) // (2 * all_rows) * 0.1)::DECIMAL(4, 1) AS outlier_health
FROM (
    SELECT 'raw' AS phase, all_rows, x, out_of_bounds FROM figures
    UNION ALL SELECT 'imputed', all_rows, x, out_of_bounds FROM imputed
    UNION ALL SELECT 'treated', all_rows, x, out_of_bounds FROM treated
)
GROUP BY phase, all_rows
