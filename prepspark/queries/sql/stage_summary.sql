WITH
raw AS (
    SELECT event_type, CASE WHEN isfinite(value) THEN value END AS x, (props IS NULL)::INT AS no_props,
        (event_id IS NULL)::INT + (ts IS NULL)::INT + (user_id IS NULL)::INT AS lasting_gaps
    FROM events
),
imputed AS (SELECT * FROM raw WHERE event_type IS NOT NULL AND x IS NOT NULL),
quartiles AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM imputed),
at_start AS (
    SELECT count(*) AS n1, sum(lasting_gaps + no_props + (event_type IS NULL)::INT + (x IS NULL)::INT) AS gaps1 FROM raw
),
after_imputation AS (SELECT count(*) AS n2, sum(lasting_gaps + no_props) AS gaps2 FROM imputed),
after_outliers AS (
    SELECT count(*) AS n3, sum(lasting_gaps + no_props) AS gaps3, sum(lasting_gaps) AS gaps4,
        count(DISTINCT event_type) AS kinds
    FROM imputed, quartiles WHERE x BETWEEN round(q1 - 1.5 * (q3 - q1), 4) AND round(q3 + 1.5 * (q3 - q1), 4)
),
stages AS (
    SELECT *, unnest(range(1, 8))::INT AS stage_no,
        unnest(['profiling', 'imputation', 'outlier', 'encoding', 'transformation', 'dimensionality', 'sampling'])
            AS stage,
        unnest([false, gaps1 = 0, n3 = n2, false, false, kinds + 4 < 10, true]) AS is_skipped
    FROM at_start, after_imputation, after_outliers
)
SELECT stage_no, stage, if(is_skipped, 'skipped', 'completed') AS status, [n1, n2, n3][least(stage_no, 3)] AS row_count,
    if(stage_no < 4, 6, kinds + 4)::INT AS column_count, if(stage_no < 4, 3, kinds + 3)::INT AS numeric_count,
    if(stage_no < 4, 2, 0) AS text_count, [gaps1, gaps2, gaps3, gaps4][least(stage_no, 4)]::BIGINT AS missing_cells
FROM stages
