WITH
-- include: passenger_categories
,
shown AS (
    SELECT *, max(value_count) OVER (PARTITION BY column_name) AS peak FROM categories
    WHERE column_name IN ('sex', 'port', 'hometown', 'occupation')
),
charted AS (SELECT column_name, 'after' AS phase, code::DOUBLE AS x, value_count AS weight FROM shown),
-- include: histograms
SELECT column_name, 'before' AS phase, place AS bar_no, category, value_count,
    (20000 * value_count + peak) // (2 * peak) / 10000 AS height
FROM shown WHERE place <= 12
UNION ALL
SELECT column_name, phase, bin_no, NULL, value_count, height FROM histograms
