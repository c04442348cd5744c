csv_lines AS (SELECT * FROM upload_lines),
-- include: csv_records
,
headers AS (
    SELECT upload_id, fields AS column_names FROM csv_records WHERE line_no = 0 AND NOT is_empty AND fields IS NOT NULL
),
named AS (
    SELECT upload_id, generate_subscripts(column_names, 1)::INT AS column_no, unnest(column_names) AS column_name
    FROM headers
),
data_rows AS (
    SELECT * FROM csv_records JOIN headers USING (upload_id)
    WHERE line_no > 0 AND NOT is_empty AND len(fields) <= len(column_names)
),
raw_cells AS (
    SELECT upload_id, line_no, column_no, entries[column_no] AS field, integers[column_no] AS whole,
        numbers[column_no] AS number
    FROM data_rows JOIN named USING (upload_id)
),
upload_columns AS (
    SELECT upload_id, column_no, column_name, count(line_no) AS row_count,
        count(line_no) - count(field) AS missing_count, count(number) = count(field) AS is_numeric
    FROM named LEFT JOIN raw_cells USING (upload_id, column_no) GROUP BY ALL
),
cells AS (
    SELECT upload_id, line_no, column_no, if(is_numeric, number, NULL) AS x, if(is_numeric, NULL, field) AS word
    FROM raw_cells JOIN upload_columns USING (upload_id, column_no)
)
