WITH
-- include: table_columns
,
imbalance AS (
    SELECT table_name, (200 * max(size) + min(size)) // (2 * min(size)) > 150 AS is_imbalanced
    FROM (
        SELECT 'passengers' AS table_name, count(*) AS size FROM passengers WHERE survived IS NOT NULL GROUP BY survived
        UNION ALL
        SELECT 'orders', count(*) FROM orders WHERE o_orderstatus IS NOT NULL GROUP BY o_orderstatus
    )
    GROUP BY table_name
),
tested AS (
    SELECT table_name, column_name, column_no,
        unnest(['profiling', 'imputation', 'outlier', 'encoding', 'transformation', 'dimensionality', 'sampling'])
            AS stage,
        unnest([false, missing_count > 0, has_outliers, family = 'categorical', abs(skew) > 1, false, false]) AS calls
    FROM table_columns
)
SELECT table_name, stage, CASE stage
    WHEN 'profiling' THEN true
    WHEN 'dimensionality' THEN count(*) >= 10
    WHEN 'sampling' THEN coalesce(bool_or(is_imbalanced), false)
    ELSE bool_or(calls)
END AS selected, coalesce(list(column_name ORDER BY column_no) FILTER (calls), []) AS evidence
FROM tested LEFT JOIN imbalance USING (table_name) GROUP BY table_name, stage
