WITH
-- include: people
,
-- include: deliveries
,
fills AS (
    SELECT median(age) AS usual_age, median(fare) AS usual_fare,
        (SELECT port FROM people GROUP BY port ORDER BY count(port) DESC, port LIMIT 1) AS usual_port
    FROM people
),
filled AS (
    SELECT passenger_id, delivery_id, changed_at, survived, coalesce(age, usual_age) AS age,
        coalesce(fare, usual_fare) AS fare, coalesce(port, usual_port) AS port
    FROM (FROM people UNION ALL BY NAME FROM deliveries), fills
),
fitted AS (
    SELECT quantile_cont(age, [0.25, 0.5, 0.75]) AS a, quantile_cont(fare, [0.25, 0.5, 0.75]) AS f,
        list_sort(list_distinct(list(port))) AS ports
    FROM filled WHERE delivery_id IS NULL
)
SELECT passenger_id, delivery_id, survived, (age - a[2]) / if(a[3] = a[1], 1, a[3] - a[1]) AS age,
    (fare - f[2]) / if(f[3] = f[1], 1, f[3] - f[1]) AS fare, list_position(ports, port) - 1 AS port
FROM filled, fitted
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC NULLS LAST, delivery_id DESC) = 1
