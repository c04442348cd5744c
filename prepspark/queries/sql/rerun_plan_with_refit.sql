WITH
-- include: people
,
-- include: deliveries
,
fills AS (
    SELECT median(age) AS usual_age, median(fare) AS usual_fare,
        (SELECT sex FROM people GROUP BY sex ORDER BY count(sex) DESC, sex LIMIT 1) AS usual_sex
    FROM people
),
quartiles AS (SELECT quantile_cont(coalesce(fare, usual_fare), [0.25, 0.75]) AS q FROM people, fills),
treated AS (
    SELECT delivery_id, batch_no, hometown, coalesce(sex, usual_sex) AS sex, coalesce(age, usual_age) AS age,
        least(greatest(coalesce(fare, usual_fare), round(q[1] - 1.5 * (q[2] - q[1]), 4)),
            round(q[2] + 1.5 * (q[2] - q[1]), 4)) AS fare
    FROM deliveries, fills, quartiles
),
fitted AS (
    SELECT batch_no, favg(age) AS mean, stddev_pop(age) AS deviation, quantile_cont(fare, [0.25, 0.5, 0.75]) AS f,
        list_sort(list_distinct(list(sex))) AS sexes, count(hometown) AS housed
    FROM treated GROUP BY batch_no
)
SELECT delivery_id, batch_no, list_position(sexes, sex) - 1 AS sex, (age - mean)
    / if(deviation = 0, 1, deviation) AS age,
    (fare - f[2]) / if(f[3] = f[1], 1, f[3] - f[1]) AS fare,
    if(hometown IS NULL, NULL, count(*) OVER (PARTITION BY batch_no, hometown) / housed) AS hometown
FROM treated JOIN fitted USING (batch_no)
