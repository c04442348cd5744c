WITH
-- include: upload_steps
,
figures AS (
-- include: column_figures
    FROM (
        SELECT *, step_id AS column_name FROM cells JOIN last_steps USING (upload_id, column_no)
        WHERE stage = 'transformation' AND is_numeric
            AND strategy IN ('standard_scaler', 'minmax_scaler', 'robust_scaler', 'log_transform', 'keep')
    )
)
SELECT upload_id, line_no, column_no, strategy, CASE strategy
    WHEN 'standard_scaler' THEN standardised
    WHEN 'minmax_scaler' THEN ranged
    WHEN 'robust_scaler' THEN robust
    WHEN 'log_transform' THEN logged
    ELSE x
END AS scaled_value
FROM figures
