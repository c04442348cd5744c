WITH
texts AS (
    SELECT 'passengers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM passengers)
    UNPIVOT INCLUDE NULLS (written FOR name IN (COLUMNS(*)))
),
-- include: typed_texts
,
filled AS (
-- include: column_figures
    FROM (
        SELECT name AS column_name, coalesce(x, if(name IN ('age', 'fare'), median(x) OVER (PARTITION BY name), NULL))
            AS x
        FROM typed_texts WHERE family = 'numerical'
    )
),
facts AS (
    SELECT count(*) AS cells, count(entry) AS present,
        count_if(entry IS NOT NULL OR name IN ('cabin', 'remarks')) + (SELECT count(x) FROM filled) - count(x)
            AS settled,
        count(DISTINCT name) FILTER (family = 'categorical') AS words,
        count(DISTINCT name) FILTER (family = 'numerical') AS numbers,
        (SELECT count(*) FROM passengers) AS n, (SELECT count_if(is_outlier) FROM filled) AS outliers,
        (SELECT coalesce((200 * max(size) + min(size)) // (2 * min(size)), 100)
            FROM (SELECT count(*) AS size FROM passengers WHERE survived IS NOT NULL GROUP BY survived)) AS ratio_pct
    FROM typed_texts
),
tenths AS (
    SELECT (500 * present + cells) // (2 * cells) AS complete, (500 * settled + cells) // (2 * cells) AS completed,
        (500 * greatest(n - outliers, 0) + n) // (2 * n) AS healthy,
        (341 * words + 421 * numbers) // (2 * (words + numbers)) AS ready,
        CASE WHEN ratio_pct <= 150 THEN 250 WHEN ratio_pct <= 200 THEN 180 WHEN ratio_pct <= 300 THEN 120
            ELSE 60 END AS even
    FROM facts
),
dimensions AS (
    SELECT unnest(['completeness', 'outlier_health', 'feature_readiness', 'balance']) AS name,
        unnest([complete, healthy, ready, even]) AS earlier,
        unnest([completed, least(healthy + 80, 250), 250, least(even + 100, 250)]) AS later
    FROM tenths
)
SELECT coalesce(name, 'total') AS dimension, (sum(earlier)::INT * 0.1)::DECIMAL(4, 1) AS score_before,
    (sum(later)::INT * 0.1)::DECIMAL(4, 1) AS score_after, (score_after - score_before)::DECIMAL(4, 1) AS improvement,
    CASE WHEN name IS NOT NULL THEN NULL WHEN score_before >= 90 THEN 'Excellent' WHEN score_before >= 75 THEN 'Good'
        WHEN score_before >= 60 THEN 'Fair' ELSE 'Poor' END AS grade_before,
    CASE WHEN name IS NOT NULL THEN NULL WHEN score_after >= 90 THEN 'Excellent' WHEN score_after >= 75 THEN 'Good'
        WHEN score_after >= 60 THEN 'Fair' ELSE 'Poor' END AS grade_after
FROM dimensions GROUP BY ROLLUP (name)
