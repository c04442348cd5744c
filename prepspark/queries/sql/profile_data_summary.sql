WITH
-- include: readings
,
-- include: deliveries
,
items AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(l_quantity) THEN l_quantity END AS l_quantity,
        CASE WHEN isfinite(l_extendedprice) THEN l_extendedprice END AS l_extendedprice,
        CASE WHEN isfinite(l_discount) THEN l_discount END AS l_discount,
        CASE WHEN isfinite(l_tax) THEN l_tax END AS l_tax)
    FROM lineitem
),
air AS (SELECT * EXCLUDE (row_id) FROM readings),
counted AS (
    SELECT 'air_readings' AS table_name, (SELECT count(*) FROM air) AS row_count, [*COLUMNS(*)] AS present,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM air)) AS different
    FROM (SELECT count(COLUMNS(*)) FROM air)
    UNION ALL
    SELECT 'passenger_batches', (SELECT count(*) FROM deliveries), [*COLUMNS(*)],
        (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries))
    FROM (SELECT count(COLUMNS(*)) FROM deliveries)
    UNION ALL
    SELECT 'lineitem', (SELECT count(*) FROM items), [*COLUMNS(*)],
        (SELECT count(*) FROM (SELECT DISTINCT * FROM items))
    FROM (SELECT count(COLUMNS(*)) FROM items)
),
listed AS (
    SELECT table_name,
        list(column_name ORDER BY ordinal_position) FILTER (data_type IN ('INTEGER', 'BIGINT', 'DOUBLE'))
            AS numeric_columns,
        list(column_name ORDER BY ordinal_position) FILTER (data_type = 'VARCHAR') AS text_columns
    FROM information_schema.columns GROUP BY table_name
)
SELECT table_name, row_count, len(present)::INT AS column_count, numeric_columns, text_columns,
    (row_count * len(present) - list_sum(present))::BIGINT AS missing_cells, row_count - different AS duplicate_rows
FROM counted JOIN listed USING (table_name)
