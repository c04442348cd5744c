WITH
-- include: upload_cells
,
whole_rows AS (
    SELECT upload_id, list(coalesce(word, if(x = 0, 0, x)::VARCHAR, '') ORDER BY column_no) AS content
    FROM cells GROUP BY upload_id, line_no
),
repeats AS (SELECT upload_id, count(*) - count(DISTINCT content) AS repeats FROM whole_rows GROUP BY upload_id)
SELECT upload_id, max(row_count) AS row_count, count(*) FILTER (is_numeric)::INT AS numeric_count,
    count(*) FILTER (NOT is_numeric)::INT AS text_count, sum(missing_count)::BIGINT AS missing_cells,
    coalesce(max(repeats), 0) AS duplicate_rows
FROM upload_columns LEFT JOIN repeats USING (upload_id) GROUP BY upload_id
