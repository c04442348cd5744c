WITH
-- include: measure_figures
,
counted AS (
    SELECT place, column_name, n, q1, q3, lower_bound, upper_bound, count(*) FILTER (is_outlier) AS iqr_outliers,
        count(*) FILTER (n > 1 AND abs(x - mean) > 3 * deviation * sqrt(n / greatest(n - 1, 1))) AS z_outliers
    FROM figures GROUP BY ALL
)
SELECT column_name, round(q1, 4) AS q1, round(q3, 4) AS q3, round(q3 - q1, 4) AS iqr, lower_bound, upper_bound,
    iqr_outliers, (20000 * iqr_outliers + n) // nullif(2 * n, 0) / 100 AS outlier_pct, z_outliers,
    iqr_outliers > 0 AND count(*) FILTER (iqr_outliers > 0) OVER (ORDER BY place) <= 8 AS in_chart
FROM counted
