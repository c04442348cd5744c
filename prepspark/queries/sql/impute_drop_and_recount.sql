WITH
-- include: deliveries
,
marked AS (
    SELECT survived IS NOT NULL AND fare IS NOT NULL AND port IS NOT NULL AS stays,
        COLUMNS(* EXCLUDE (cabin, remarks)) IS NULL
    FROM deliveries
)
SELECT column_name, count(*) FILTER (is_gap) AS missing_before, count(*) FILTER (is_gap AND stays) AS missing_after,
    count(*) AS rows_before, count(*) FILTER (stays) AS rows_after
FROM marked UNPIVOT (is_gap FOR column_name IN (COLUMNS(* EXCLUDE (stays))))
GROUP BY column_name HAVING missing_after > 0
