WITH
-- include: measures
SELECT a.column_name AS column_a, b.column_name AS column_b, regr_count(a.x, b.x)::BIGINT AS pair_count,
    CASE WHEN regr_sxx(a.x, b.x) > 0 AND regr_syy(a.x, b.x) > 0 THEN corr(a.x, b.x) END AS correlation
FROM measures a JOIN measures b ON a.row_id = b.row_id AND a.place < b.place
GROUP BY ALL
