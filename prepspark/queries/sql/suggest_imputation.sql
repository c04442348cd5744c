WITH
-- include: table_columns
SELECT table_name, column_name, missing_pct, CASE
    WHEN missing_pct > 60 THEN 'drop_column'
    WHEN family = 'numerical' THEN if(abs(skew) > 1 OR has_outliers, 'median', 'mean')
    ELSE if(missing_pct > 30, 'constant', 'mode')
END AS strategy
FROM table_columns WHERE table_name <> 'orders' AND family <> 'other' AND missing_count > 0
