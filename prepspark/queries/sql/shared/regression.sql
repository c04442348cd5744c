-- The F score of a line of y on x for each feature of `paired`, ranked.
scores AS (
    SELECT feature, count(*) AS row_count, CASE
        WHEN count(*) < 3 OR min(x) = max(x) OR min(y) = max(y) THEN 0
        WHEN 1 - corr(y, x) ** 2 < 1e-13 THEN 'inf'::DOUBLE
        ELSE round(corr(y, x) ** 2 / (1 - corr(y, x) ** 2) * (count(*) - 2), 4)
    END AS f_score
    FROM paired GROUP BY feature
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY f_score DESC, feature DESC)::INT AS place FROM scores
)
