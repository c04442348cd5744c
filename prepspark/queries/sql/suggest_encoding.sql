WITH
-- include: table_columns
SELECT table_name, column_name, distinct_count, CASE
    WHEN 10 * distinct_count > 9 * row_count THEN 'drop'
    WHEN distinct_count <= 2 THEN 'label'
    WHEN distinct_count <= 20 THEN 'onehot'
    ELSE 'frequency'
END AS strategy, CASE strategy WHEN 'drop' THEN 0 WHEN 'onehot' THEN distinct_count ELSE 1 END::INT AS output_columns
FROM table_columns WHERE table_name <> 'orders' AND family = 'categorical'
