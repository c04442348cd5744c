WITH
-- include: upload_cells
SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line_no)::INT AS row_no, line_no, column_names,
    list_transform(range(1, len(column_names) + 1), lambda place: coalesce(entries[place], '')) AS cells
FROM data_rows QUALIFY row_no <= 8
