WITH
-- include: measures
,
paired AS (
    SELECT {'place': place, 'name': column_name} AS feature, x, pm25 AS y
    FROM measures JOIN readings USING (row_id) WHERE place <= 9 AND pm25 IS NOT NULL
    QUALIFY count(x) OVER (PARTITION BY row_id) = 9
),
-- include: regression
SELECT feature.name AS column_name, row_count, f_score, place FROM ranked
