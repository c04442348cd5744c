-- The F score of x against the classes y for each feature of `labelled`, ranked.
centred AS (
    SELECT *, favg(x) OVER (PARTITION BY feature) AS overall, favg(x) OVER (PARTITION BY feature, y) AS class_mean,
        min(x) OVER (PARTITION BY feature, y) = max(x) OVER (PARTITION BY feature, y) AS is_flat
    FROM labelled
),
scores AS (
    SELECT feature, CASE
        WHEN min(x) = max(x) OR count(DISTINCT y) < 2 OR count(*) = count(DISTINCT y) THEN NULL
        WHEN bool_and(is_flat) THEN 'inf'::DOUBLE
        ELSE round((fsum((class_mean - overall) ** 2) / (count(DISTINCT y) - 1))
            / (fsum((x - class_mean) ** 2) / (count(*) - count(DISTINCT y))), 4)
    END AS f_score
    FROM centred GROUP BY feature
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature DESC)::INT AS place FROM scores
)
