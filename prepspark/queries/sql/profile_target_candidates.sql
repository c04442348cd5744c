WITH
texts AS (
    SELECT 'inspections' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM inspections)
    UNPIVOT (written FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'air_readings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM air_readings)
        UNPIVOT (written FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lineitem', * FROM (SELECT COLUMNS(*)::VARCHAR FROM lineitem) UNPIVOT (written FOR name IN (COLUMNS(*)))
),
-- include: typed_texts
SELECT table_name, name AS column_name, column_no, count(DISTINCT entry)::INT AS distinct_count,
    if(distinct_count = 2, 'binary classification', 'multiclass classification') AS target_kind,
    distinct_count = 2 AND family = 'numerical' AS numeric_binary
FROM typed_texts GROUP BY table_name, name, column_no, family HAVING distinct_count BETWEEN 2 AND 10
