WITH
-- include: people
,
labelled AS (SELECT * FROM people WHERE survived IS NOT NULL),
fills AS (
    SELECT count(*) AS n, median(age) AS usual_age, favg(fare) AS usual_fare,
        (SELECT port FROM labelled GROUP BY port ORDER BY count(port) DESC, port LIMIT 1) AS usual_port,
        n - count(age) AS no_age, n - count(fare) AS no_fare, n - count(port) AS no_port
    FROM labelled
),
filled AS (
    SELECT coalesce(age, usual_age) AS age, coalesce(fare, usual_fare) AS fare, coalesce(port, usual_port) AS port
    FROM labelled, fills
),
limits AS (
    SELECT [round(a[1] - 1.5 * (a[2] - a[1]), 4), round(a[2] + 1.5 * (a[2] - a[1]), 4)] AS ages,
        [round(f[1] - 1.5 * (f[2] - f[1]), 4), round(f[2] + 1.5 * (f[2] - f[1]), 4)] AS fares
    FROM (SELECT quantile_cont(age, [0.25, 0.75]) AS a, quantile_cont(fare, [0.25, 0.75]) AS f FROM filled)
),
kept AS (
    SELECT count(*) AS m, count_if(fare NOT BETWEEN fares[1] AND fares[2])::BIGINT AS capped,
        count(DISTINCT port) AS ports, count(port) AS with_port, count(fare) AS with_fare,
        [favg(age), stddev_pop(age)] AS moments,
        [min(least(greatest(fare, fares[1]), fares[2])), max(least(greatest(fare, fares[1]), fares[2]))] AS extremes
    FROM filled, limits WHERE age BETWEEN ages[1] AND ages[2]
)
SELECT unnest(range(1, 10))::INT AS step_no,
    unnest(['imputation', 'imputation', 'imputation', 'imputation', 'outlier', 'outlier', 'encoding',
        'transformation', 'transformation']) AS stage,
    unnest(['survived', 'age', 'fare', 'port', 'age', 'fare', 'port', 'age', 'fare']) AS column_name,
    unnest(['drop_rows', 'median', 'mean', 'mode', 'drop_rows', 'winsorize', 'label', 'standard_scaler',
        'minmax_scaler']) AS strategy,
    unnest([[], [usual_age], [usual_fare], [], ages, fares, [ports], moments, extremes]) AS params,
    unnest([NULL, NULL, NULL, usual_port]) AS fill_text,
    unnest([(SELECT count(*) FROM people) - n, no_age, no_fare, no_port, n - m, capped, with_port, m, with_fare])
        AS affected,
    unnest([n, n, n, n, m, m, m, m, m]) AS rows_after
FROM fills, limits, kept
