WITH
-- include: upload_profiles
,
ruled AS (
    SELECT *, CASE
        WHEN distinct_count = 2 AND contains(lower(learning_objective), 'classification') THEN 1
        WHEN is_numeric AND contains(lower(learning_objective), 'regression') THEN 2
        WHEN distinct_count BETWEEN 2 AND 10 THEN 3
        ELSE 4
    END AS rule_no
    FROM profiles JOIN uploads USING (upload_id)
)
SELECT upload_id, column_no, column_name, distinct_count,
    ['binary', 'last_numeric', 'first_candidate', 'last_column'][rule_no] AS chosen_by
FROM ruled
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY rule_no, if(rule_no IN (1, 3), column_no, -column_no)) = 1
