WITH
-- include: upload_profiles
SELECT upload_id, column_no, is_numeric, row_count, missing_count, distinct_count, mean_value, median_value, std_value,
    outlier_count, top_value
FROM profiles
