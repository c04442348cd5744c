-- The cells in `texts` with their column's place and family, a numeric x, and an `entry` that is null if missing.
typed_texts AS (
    SELECT t.table_name, name, ordinal_position::INT AS column_no, CASE
        WHEN data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'numerical'
        WHEN data_type = 'VARCHAR' THEN 'categorical'
        ELSE 'other'
    END AS family,
        CASE WHEN family = 'numerical' AND isfinite(try_cast(written AS DOUBLE)) THEN written::DOUBLE + 0 END AS x,
        if(family = 'numerical', if(x = 0, '0', x::VARCHAR), written) AS entry
    FROM texts t JOIN information_schema.columns c ON t.table_name = c.table_name AND name = column_name
)
