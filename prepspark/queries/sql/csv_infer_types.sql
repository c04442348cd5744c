WITH
-- include: upload_cells
SELECT upload_id, column_no, column_name, CASE
    WHEN row_count = 0 THEN 'string'
    WHEN count(whole) = row_count THEN 'bigint'
    WHEN is_numeric THEN 'double'
    WHEN count(*) FILTER (field IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) = row_count THEN 'boolean'
    ELSE 'string'
END AS inferred_type, missing_count
FROM upload_columns LEFT JOIN raw_cells USING (upload_id, column_no)
GROUP BY upload_id, column_no, column_name, row_count, is_numeric, missing_count
