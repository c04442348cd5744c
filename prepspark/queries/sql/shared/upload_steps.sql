-- include: upload_cells
,
-- The last step for each stage and column name, with the first column of that name.
last_steps AS (
    SELECT upload_id, step_id, stage, strategy, column_no, is_numeric
    FROM plan_steps JOIN upload_columns USING (upload_id, column_name)
    QUALIFY row_number() OVER (PARTITION BY upload_id, stage, column_name ORDER BY step_id DESC, column_no) = 1
)
