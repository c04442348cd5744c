-- include: upload_cells
,
classes AS (
    SELECT upload_id, column_no, count(*) AS distinct_count, first(word ORDER BY n DESC, word) AS top_value,
        ((200 * max(n) + min(n)) // (2 * min(n)) * 0.01)::DECIMAL(18, 2) AS imbalance_ratio
    FROM (SELECT upload_id, column_no, x, word, count(*) AS n FROM cells GROUP BY ALL)
    WHERE x IS NOT NULL OR word IS NOT NULL GROUP BY ALL
),
spreads AS (
    SELECT upload_id, column_no, favg(x) AS mean_value, median(x) AS median_value, stddev_samp(x) AS std_value,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM cells GROUP BY ALL
),
strays AS (
    SELECT upload_id, column_no, count(*) AS strays FROM cells JOIN spreads USING (upload_id, column_no)
    WHERE x < q1 - 1.5 * (q3 - q1) - 1e-9 OR x > q3 + 1.5 * (q3 - q1) + 1e-9 GROUP BY ALL
),
profiles AS (
    SELECT * REPLACE (coalesce(distinct_count, 0) AS distinct_count),
        if(is_numeric, coalesce(strays, 0), NULL) AS outlier_count
    FROM upload_columns LEFT JOIN classes USING (upload_id, column_no)
    LEFT JOIN spreads USING (upload_id, column_no) LEFT JOIN strays USING (upload_id, column_no)
)
