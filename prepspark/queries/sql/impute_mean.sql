WITH
-- include: gauges
,
filled AS (SELECT *, coalesce(x, favg(x) OVER (PARTITION BY place)) AS y FROM gauges)
SELECT inspection_id, list(y ORDER BY place) AS features, (count(y) - count(x))::INT AS filled_count
FROM filled GROUP BY inspection_id
