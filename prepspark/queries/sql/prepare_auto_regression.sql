WITH
-- include: measures
,
raw AS (
-- include: column_figures
    FROM (FROM measures WHERE place < 11 AND row_id IN (SELECT row_id FROM readings WHERE pm25 IS NOT NULL))
),
imputations AS (
    SELECT column_name, CASE
        WHEN count(x) = count(*) THEN 'none'
        WHEN 100 * (count(*) - count(x)) >= 60.005 * count(*) THEN 'drop_column'
        WHEN bool_or(is_outlier) OR abs(max(skew)) > 1 THEN 'median'
        ELSE 'mean'
    END AS imputation
    FROM raw GROUP BY column_name
),
filled AS (
-- include: column_figures
    FROM (
        SELECT row_id, column_name, coalesce(x, if(imputation = 'median', med, mean)) AS x
        FROM raw JOIN imputations USING (column_name) WHERE imputation <> 'drop_column'
    )
),
actions AS (
    SELECT column_name, CASE
        WHEN NOT bool_or(is_outlier) THEN 'keep'
        WHEN 100 * count_if(is_outlier) >= 20.005 * count(*) THEN 'winsorize'
        WHEN 100 * count_if(is_outlier) < 1.995 * count(*) THEN 'drop_rows'
        WHEN max(skew) > 1 THEN 'log_transform'
        ELSE 'winsorize'
    END AS outlier_action
    FROM filled GROUP BY column_name
),
kept AS (
-- include: column_figures
    FROM (
        SELECT column_name, outlier_action, if(outlier_action = 'winsorize', clipped, x) AS x
        FROM filled JOIN actions USING (column_name)
        QUALIFY NOT bool_or(outlier_action = 'drop_rows' AND out_of_bounds) OVER (PARTITION BY row_id)
    )
),
treated AS (
-- include: column_figures
    FROM (SELECT column_name, if(outlier_action = 'log_transform', logged, x) AS x FROM kept)
),
scaled AS (
    SELECT column_name, CASE
        WHEN bool_and(x IN (0, 1)) OVER (PARTITION BY column_name) THEN 'keep'
        WHEN skew > 1 THEN 'log_transform'
        WHEN bool_or(is_outlier) OVER (PARTITION BY column_name) THEN 'robust_scaler'
        ELSE 'standard_scaler'
    END AS scaling,
        CASE scaling WHEN 'log_transform' THEN logged WHEN 'robust_scaler' THEN robust ELSE standardised END AS y
    FROM treated
)
SELECT * FROM imputations LEFT JOIN actions USING (column_name) LEFT JOIN (
    SELECT column_name, scaling, count(*) AS row_count, min(y) AS min_value, max(y) AS max_value FROM scaled
        GROUP BY ALL
) USING (column_name)
