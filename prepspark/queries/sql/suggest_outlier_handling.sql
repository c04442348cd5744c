WITH
-- include: measures
,
figures AS (
-- include: column_figures
    FROM (
        SELECT column_name, x FROM measures
        UNION ALL SELECT unnest(['reading_id', 'station_id']), unnest([reading_id, station_id]) FROM readings
    )
)
SELECT column_name, (20000 * count(*) + n) // (2 * n) / 100 AS outlier_pct, CASE
    WHEN ends_with(column_name, '_id') OR column_name = 'pm25' THEN 'keep'
    WHEN outlier_pct > 20 THEN 'winsorize'
    WHEN outlier_pct < 2 THEN 'drop_rows'
    WHEN skew > 1 THEN 'log_transform'
    ELSE 'winsorize'
END AS strategy
FROM figures WHERE is_outlier GROUP BY column_name, n, skew
