WITH
-- include: upload_steps
,
figures AS (
-- include: column_figures
    FROM (
        SELECT *, step_id AS column_name FROM cells JOIN last_steps USING (upload_id, column_no)
        WHERE stage = 'outlier' AND is_numeric AND strategy IN ('winsorize', 'log_transform', 'drop_rows', 'keep')
    )
),
tagged AS (
    SELECT *, min(step_id) FILTER (strategy = 'drop_rows' AND (x IS NULL OR out_of_bounds))
        OVER (PARTITION BY upload_id, line_no) AS dropped_at
    FROM figures
),
seen AS (SELECT *, min(x) OVER (PARTITION BY step_id) AS least_seen FROM tagged
    WHERE coalesce(dropped_at > step_id, true))
SELECT upload_id, line_no, column_no, strategy, CASE strategy
    WHEN 'winsorize' THEN clipped
    WHEN 'log_transform' THEN ln(if(least_seen > 0, x, x - least_seen + 1))
    ELSE x
END AS treated_value
FROM seen WHERE dropped_at IS NULL
