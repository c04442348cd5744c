WITH
-- include: upload_profiles
SELECT upload_id, column_no AS target_no, imbalance_ratio, CASE
    WHEN contains(lower(learning_objective), 'regression') OR imbalance_ratio IS NULL THEN 'skipped'
    WHEN imbalance_ratio <= 1.5 THEN 'none'
    WHEN row_count < 500 THEN 'oversample'
    ELSE 'smote'
END AS strategy
FROM profiles JOIN uploads USING (upload_id)
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY
    if(distinct_count = 2 AND contains(lower(learning_objective), 'classification'), column_no, NULL) NULLS LAST,
    if(distinct_count BETWEEN 2 AND 10, column_no, NULL) NULLS LAST, column_no DESC) = 1
