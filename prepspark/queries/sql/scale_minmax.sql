WITH
amounts AS (
    SELECT row_id, l_orderkey, l_linenumber, column_name, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM (SELECT row_number() OVER () AS row_id, * FROM lineitem)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (l_quantity, l_extendedprice, l_discount, l_tax))
),
ranges AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM amounts GROUP BY column_name),
scaled AS (SELECT *, (x - lo) / if(hi = lo, 1, hi - lo) AS y FROM amounts JOIN ranges USING (column_name))
SELECT l_orderkey, l_linenumber, max(y) FILTER (column_name = 'l_quantity') AS l_quantity,
    max(y) FILTER (column_name = 'l_extendedprice') AS l_extendedprice,
    max(y) FILTER (column_name = 'l_discount') AS l_discount, max(y) FILTER (column_name = 'l_tax') AS l_tax
FROM scaled GROUP BY row_id, l_orderkey, l_linenumber
