WITH
-- include: people
,
known AS (SELECT * FROM people WHERE survived IS NOT NULL),
numbers AS (
    SELECT survived, unnest(range(1, 6)) AS source_no,
        unnest(['travel_class', 'age', 'siblings', 'parents', 'fare']) AS name,
        unnest([travel_class, age, siblings, parents, fare]) AS x
    FROM known
),
words AS (
    SELECT survived, unnest(range(6, 9)) AS source_no,
        unnest(['sex_' || sex, 'port_' || port, 'occupation_' || occupation]) AS hot
    FROM known
),
labelled AS (
    SELECT {'source_no': source_no, 'name': name} AS feature, coalesce(x, median(x) OVER (PARTITION BY name), 0) AS x,
        survived AS y
    FROM numbers
    UNION ALL
    SELECT {'source_no': source_no, 'name': name}, (hot IS NOT DISTINCT FROM name)::INT, survived
    FROM words JOIN (SELECT DISTINCT source_no, hot AS name FROM words WHERE hot IS NOT NULL) USING (source_no)
),
-- include: anova
SELECT feature.name AS feature_name, f_score, place, place <= greatest(5, (count(*) OVER () + 1) // 2) AS selected
    FROM ranked
