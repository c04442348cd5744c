WITH
-- include: table_columns
SELECT column_name, column_no, missing_count, missing_pct, row_number() OVER (ORDER BY column_no) <= 10 AS in_chart
FROM table_columns WHERE table_name = 'air_readings' AND missing_count > 0
