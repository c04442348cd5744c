WITH
-- include: people
,
labelled AS (SELECT * FROM people WHERE survived IS NOT NULL),
filled AS (
    SELECT passenger_id, survived,
        coalesce(sex, (SELECT sex FROM labelled GROUP BY sex ORDER BY count(sex) DESC, sex LIMIT 1)) AS sex,
        coalesce(age, median(age) OVER ()) AS age, coalesce(fare, median(fare) OVER ()) AS fare,
        coalesce(hometown, 'Unknown') AS hometown,
        coalesce(occupation, (SELECT occupation FROM labelled GROUP BY 1 ORDER BY count(occupation) DESC, 1 LIMIT 1))
            AS occupation
    FROM labelled
),
limits AS (SELECT quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.75) AS q3, min(fare) AS lo FROM filled),
treated AS (
    SELECT filled.* REPLACE (
        least(greatest(age, round(q1 - 1.5 * (q3 - q1), 4)), round(q3 + 1.5 * (q3 - q1), 4)) AS age,
        ln(if(lo > 0, fare, fare - lo + 1)) AS fare)
    FROM filled, limits
),
fitted AS (SELECT min(age) AS lo, max(age) AS hi, favg(fare) AS mean, stddev_pop(fare) AS deviation FROM treated)
SELECT passenger_id, survived, if(sex IS NULL, NULL, dense_rank() OVER (ORDER BY sex) - 1)::INT AS sex,
    (age - lo) / if(hi = lo, 1, hi - lo) AS age, (fare - mean) / if(deviation = 0, 1, deviation) AS fare,
    count(*) OVER (PARTITION BY hometown) / count(*) OVER () AS hometown,
    if(occupation IS NULL, NULL, dense_rank() OVER (ORDER BY occupation) - 1)::INT AS occupation
FROM treated, fitted
