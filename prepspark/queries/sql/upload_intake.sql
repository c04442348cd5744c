WITH
csv_lines AS (SELECT * FROM upload_lines),
-- include: csv_records
,
first_lines AS (SELECT upload_id, len(fields) AS width FROM csv_records WHERE line_no = 0 AND NOT is_empty),
files AS (
    SELECT upload_id, width, min(line_no) FILTER (fields IS NULL OR len(fields) > width) AS bad_line, count(*) - 1 AS n
    FROM csv_records JOIN first_lines USING (upload_id) WHERE line_no >= 0 AND NOT is_empty GROUP BY ALL
)
SELECT upload_id, CASE
    WHEN source_kind = 'file' AND NOT ends_with(file_name, '.csv') THEN 'rejected'
    WHEN n IS NULL THEN 'empty'
    WHEN bad_line IS NOT NULL THEN 'parse_error'
    ELSE 'loaded'
END AS status,
    if(status = 'parse_error', bad_line, NULL) AS first_bad_line,
    if(status = 'loaded', width, NULL)::INT AS column_count, if(status = 'loaded', n, NULL) AS row_count
FROM uploads LEFT JOIN files USING (upload_id)
