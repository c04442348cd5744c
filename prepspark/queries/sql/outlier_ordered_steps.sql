WITH
-- include: people
,
limits AS (
    SELECT quantile_cont(age, [0.25, 0.75]) AS a, quantile_cont(siblings::DOUBLE, [0.25, 0.75]) AS s,
        min(fare) AS cheapest,
        round(s[1] - 1.5 * (s[2] - s[1]), 4) AS fewest, round(s[2] + 1.5 * (s[2] - s[1]), 4) AS most
    FROM people
)
SELECT passenger_id, ln(if(cheapest > 0, fare, fare - cheapest + 1)) AS fare, age,
    CASE WHEN siblings < fewest THEN fewest WHEN siblings > most THEN most ELSE siblings END AS siblings,
    ln(if(min(parents) OVER () > 0, parents, parents - min(parents) OVER () + 1)) AS parents, travel_class
FROM people, limits
WHERE age BETWEEN round(a[1] - 1.5 * (a[2] - a[1]), 4) AND round(a[2] + 1.5 * (a[2] - a[1]), 4)
