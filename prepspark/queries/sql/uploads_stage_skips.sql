WITH
-- include: upload_profiles
SELECT upload_id, unnest(['imputation', 'outlier', 'encoding', 'transformation', 'dimensionality', 'sampling'])
    AS stage,
    unnest([
        if(max(missing_count) = 0, 'no_missing', NULL),
        if(max(outlier_count) > 0, NULL, 'no_outliers'),
        if(bool_and(is_numeric), 'no_categorical', NULL),
        if(bool_or(is_numeric), NULL, 'no_numerical'),
        if(count(*) < 10, 'few_columns', NULL),
        if(contains(lower(learning_objective), 'regression'), 'regression', NULL)
    ]) AS skip_reason
FROM profiles JOIN uploads USING (upload_id) GROUP BY upload_id, learning_objective
