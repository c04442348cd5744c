WITH
-- include: measure_figures
,
filled AS (
-- include: column_figures
    FROM (
        SELECT row_id, column_name, coalesce(x, med) AS x FROM figures
            WHERE column_name IN ('temp_avg', 'pressure', 'pm25')
    )
),
kept AS (
-- include: column_figures
    FROM (SELECT column_name, x FROM filled QUALIFY NOT bool_or(out_of_bounds OR x IS NULL) OVER (PARTITION BY row_id))
)
SELECT stage, column_name, attempt, count(*) AS row_count, favg(x) AS mean_value, max(x) AS max_value
FROM (
    SELECT 'imputation' AS stage, 1 AS attempt, column_name, x FROM filled
    UNION ALL SELECT 'outlier', 2, column_name, x FROM kept
    UNION ALL SELECT 'transformation', 2, column_name, ranged FROM kept
)
GROUP BY ALL
