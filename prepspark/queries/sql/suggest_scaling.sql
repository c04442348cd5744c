WITH
figures AS (
-- include: column_figures
    FROM (
        SELECT column_name, raw, CASE WHEN isfinite(raw) THEN raw - median(raw) OVER (PARTITION BY column_name) END AS x
        FROM (SELECT COLUMNS(* EXCLUDE (defect))::DOUBLE FROM inspections)
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
    )
)
SELECT column_name, count(*) FILTER (is_outlier) AS outlier_count, CASE
    WHEN column_name IN ('inspection_id', 'service_hours') OR count(x) FILTER (raw NOT IN (0, 1)) = 0 THEN 'keep'
    WHEN skew > 1 THEN 'log_transform'
    WHEN outlier_count > 0 THEN 'robust_scaler'
    ELSE 'standard_scaler'
END AS strategy
FROM figures GROUP BY column_name, skew
