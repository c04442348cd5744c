WITH
-- include: upload_cells
,
allowed (stage, strategies) AS (
    VALUES ('imputation', ['mean', 'median', 'mode', 'constant', 'drop_column', 'drop_rows']),
        ('outlier', ['winsorize', 'log_transform', 'drop_rows', 'keep']),
        ('encoding', ['onehot', 'label', 'frequency', 'drop', 'keep']),
        ('transformation', ['standard_scaler', 'minmax_scaler', 'robust_scaler', 'log_transform', 'keep'])
),
first_columns AS (SELECT upload_id, column_name, arg_min(is_numeric, column_no) AS is_numeric FROM upload_columns
    GROUP BY ALL)
SELECT step_id, upload_id, CASE
    WHEN upload_id NOT IN (SELECT upload_id FROM headers) THEN 'no_dataset'
    WHEN strategies IS NULL THEN 'unknown_stage'
    WHEN is_numeric IS NULL THEN 'unknown_column'
    WHEN step_id < max(step_id) OVER (PARTITION BY upload_id, stage, column_name) THEN 'superseded'
    WHEN NOT coalesce(strategy IN strategies, false) THEN 'unknown_strategy'
    WHEN NOT is_numeric AND (strategy IN ('mean', 'median') OR stage IN ('outlier', 'transformation')
        AND strategy <> 'keep')
        THEN 'wrong_type'
    ELSE 'ok'
END AS verdict
FROM plan_steps LEFT JOIN allowed USING (stage) LEFT JOIN first_columns USING (upload_id, column_name)
