WITH
-- include: upload_steps
SELECT upload_id, line_no, column_no, strategy, CASE
    WHEN x IS NULL AND word IS NULL THEN NULL
    WHEN strategy = 'frequency'
        THEN count(*) OVER (PARTITION BY step_id, x, word)
            / count(coalesce(word, x::VARCHAR)) OVER (PARTITION BY step_id)
    ELSE dense_rank() OVER (PARTITION BY step_id ORDER BY x NULLS LAST, word NULLS LAST) - 1
END AS encoded_value
FROM cells JOIN last_steps USING (upload_id, column_no)
WHERE stage = 'encoding' AND strategy IN ('label', 'onehot', 'frequency')
