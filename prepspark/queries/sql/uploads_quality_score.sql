WITH
-- include: upload_profiles
,
facts AS (
    SELECT upload_id, max(row_count) AS n, count(*) AS width, sum(missing_count)::BIGINT AS gaps,
        coalesce(sum(outlier_count), 0)::BIGINT AS outliers, sum(if(is_numeric, 21, 17))::BIGINT AS points,
        coalesce(arg_min(imbalance_ratio, column_no) FILTER (distinct_count BETWEEN 2 AND 10), 1) AS ratio
    FROM profiles WHERE row_count > 0 GROUP BY upload_id
)
SELECT upload_id, ((500 * (n * width - gaps) + n * width) // (2 * n * width) * 0.1)::DECIMAL(4, 1) AS completeness,
    ((500 * greatest(n - outliers, 0) + n) // (2 * n) * 0.1)::DECIMAL(4, 1) AS outlier_health,
    ((20 * points + width) // (2 * width) * 0.1)::DECIMAL(4, 1) AS feature_readiness,
    CASE WHEN ratio <= 1.5 THEN 25 WHEN ratio <= 2 THEN 18 WHEN ratio <= 3 THEN 12 ELSE 6 END::DECIMAL(4, 1) AS balance,
    (completeness + outlier_health + feature_readiness + balance)::DECIMAL(4, 1) AS total,
    CASE WHEN total >= 90 THEN 'Excellent' WHEN total >= 75 THEN 'Good' WHEN total >= 60 THEN 'Fair'
        ELSE 'Poor' END AS grade
FROM facts
