WITH
-- include: people
,
-- include: deliveries
,
fills AS (
    SELECT median(age) AS usual_age, median(fare) AS usual_fare,
        (SELECT sex FROM people GROUP BY sex ORDER BY count(sex) DESC, sex LIMIT 1) AS usual_sex,
        (SELECT port FROM people GROUP BY port ORDER BY count(port) DESC, port LIMIT 1) AS usual_port
    FROM people
),
filled AS (
    SELECT delivery_id, passenger_id, coalesce(sex, usual_sex) AS sex, coalesce(age, usual_age) AS age,
        coalesce(fare, usual_fare) AS fare, coalesce(hometown, 'Unknown') AS hometown,
            coalesce(port, usual_port) AS port
    FROM (FROM people UNION ALL BY NAME FROM deliveries), fills
),
quartiles AS (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.75) AS q3 FROM filled
    WHERE delivery_id IS NULL),
clipped AS (
    SELECT filled.* REPLACE (least(greatest(fare, round(q1 - 1.5 * (q3 - q1), 4)), round(q3 + 1.5 * (q3 - q1), 4))
        AS fare)
    FROM filled, quartiles
),
fitted AS (
    SELECT count(*) AS n, favg(age) AS mean, stddev_pop(age) AS deviation, min(fare) AS lo, max(fare) AS hi,
        list_sort(list_distinct(list(sex))) AS sexes, list_sort(list_distinct(list(port))) AS ports
    FROM clipped WHERE delivery_id IS NULL
),
towns AS (SELECT hometown, count(*) AS residents FROM clipped WHERE delivery_id IS NULL GROUP BY hometown)
SELECT delivery_id, passenger_id, list_position(sexes, sex) - 1 AS sex,
    (age - mean) / if(deviation = 0, 1, deviation) AS age, (fare - lo) / if(hi = lo, 1, hi - lo) AS fare,
    residents / n AS hometown, list_transform(ports, lambda p: (p = port)::INT) AS port_flags
FROM clipped LEFT JOIN towns USING (hometown), fitted
WHERE delivery_id IS NOT NULL
