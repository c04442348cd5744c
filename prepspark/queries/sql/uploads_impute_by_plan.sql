WITH
-- include: upload_steps
,
steps AS (SELECT * FROM last_steps WHERE stage = 'imputation'),
tagged AS (
    SELECT *, min(step_id) FILTER (strategy = 'drop_rows' AND x IS NULL AND word IS NULL)
        OVER (PARTITION BY upload_id, line_no) AS dropped_at
    FROM cells LEFT JOIN steps USING (upload_id, column_no)
),
seen AS (SELECT * FROM tagged WHERE coalesce(dropped_at > step_id, true) AND (x IS NOT NULL OR word IS NOT NULL)),
centres AS (SELECT upload_id, column_no, favg(x) AS mean, median(x) AS med FROM seen GROUP BY ALL),
modes AS (
    SELECT upload_id, column_no, x AS usual_x, word AS usual_word FROM seen GROUP BY upload_id, column_no, x, word
    QUALIFY row_number() OVER (PARTITION BY upload_id, column_no ORDER BY count(*) DESC, x, word) = 1
)
SELECT upload_id, line_no, column_no,
    coalesce(x, CASE strategy WHEN 'mean' THEN mean WHEN 'median' THEN med WHEN 'mode' THEN usual_x END)
        AS number_value,
    coalesce(word, CASE WHEN strategy = 'mode' THEN usual_word WHEN strategy = 'constant' AND x IS NULL
        THEN 'Unknown' END)
        AS text_value
FROM tagged LEFT JOIN centres USING (upload_id, column_no) LEFT JOIN modes USING (upload_id, column_no)
WHERE dropped_at IS NULL AND strategy IS DISTINCT FROM 'drop_column'
