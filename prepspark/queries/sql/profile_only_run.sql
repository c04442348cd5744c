WITH
-- include: table_columns
SELECT column_name, column_no, family, row_count, missing_count, missing_pct, distinct_count,
    CASE WHEN family <> 'categorical' THEN NULL WHEN distinct_count <= 2 THEN 'binary' WHEN distinct_count <= 10
        THEN 'low'
        WHEN distinct_count <= 50 THEN 'medium' ELSE 'high' END AS cardinality,
    CASE WHEN distinct_count = 2 THEN 'binary classification'
        WHEN distinct_count BETWEEN 3 AND 10 THEN 'multiclass classification' END AS target_kind
FROM table_columns WHERE table_name = 'passengers'
