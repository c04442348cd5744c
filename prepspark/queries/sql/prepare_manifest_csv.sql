WITH
-- include: manifest
,
filled AS (
    SELECT * REPLACE (
        coalesce(age, median(age) OVER ()) AS age,
        coalesce(siblings, median(siblings::DOUBLE) OVER ()) AS siblings,
        coalesce(fare, median(fare) OVER ()) AS fare,
        coalesce(sex, (SELECT sex FROM manifest GROUP BY sex ORDER BY count(sex) DESC, sex LIMIT 1)) AS sex,
        coalesce(port, (SELECT port FROM manifest GROUP BY port ORDER BY count(port) DESC, port LIMIT 1)) AS port)
    FROM manifest
),
quartiles AS (SELECT quantile_cont(siblings, [0.25, 0.75]) AS s, quantile_cont(fare, [0.25, 0.75]) AS f FROM filled),
clipped AS (
    SELECT filled.* REPLACE (
        least(greatest(siblings, round(s[1] - 1.5 * (s[2] - s[1]), 4)), round(s[2] + 1.5 * (s[2] - s[1]), 4))
            AS siblings,
        least(greatest(fare, round(f[1] - 1.5 * (f[2] - f[1]), 4)), round(f[2] + 1.5 * (f[2] - f[1]), 4)) AS fare)
    FROM filled, quartiles
),
fitted AS (
    SELECT favg(age) AS mean, stddev_pop(age) AS deviation, min(siblings) AS lo, max(siblings) AS hi,
        quantile_cont(fare, [0.25, 0.5, 0.75]) AS f, list_sort(list_distinct(list(port))) AS ports,
        list_sort(list_distinct(list(sex))) AS sexes
    FROM clipped
)
SELECT passenger_id, survived, travel_class, list_position(sexes, sex) - 1 AS sex,
    (age - mean) / if(deviation = 0, 1, deviation) AS age, (siblings - lo) / if(hi = lo, 1, hi - lo) AS siblings,
    parents, (fare - f[2]) / if(f[3] = f[1], 1, f[3] - f[1]) AS fare,
    list_transform(ports, lambda p: (p = port)::INT) AS port_flags
FROM clipped, fitted
