-- Gaps, distinct values, skew and outliers of every column of the passengers, the air readings and the orders.
texts AS (
    SELECT 'passengers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM passengers)
    UNPIVOT INCLUDE NULLS (written FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'air_readings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM air_readings)
    UNPIVOT INCLUDE NULLS (written FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM orders)
    UNPIVOT INCLUDE NULLS (written FOR name IN (COLUMNS(*)))
),
-- include: typed_texts
,
table_figures AS (
-- include: column_figures
    FROM (SELECT *, table_name || '.' || name AS column_name FROM typed_texts)
),
table_columns AS (
    SELECT table_name, name AS column_name, column_no, family, count(*) AS row_count,
        count(*) - count(entry) AS missing_count, count(DISTINCT entry) AS distinct_count,
        (20000 * (count(*) - count(entry)) + count(*)) // (2 * count(*)) / 100 AS missing_pct,
        max(skew) AS skew, bool_or(is_outlier) AS has_outliers
    FROM table_figures GROUP BY table_name, name, column_no, family
)
