WITH
labelled AS (
    SELECT vec_id, generate_subscripts(embedding, 1)::INT AS feature, unnest(embedding)::DOUBLE AS x, label AS y
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda e: isfinite(e))) = 64
),
-- include: anova
SELECT vec_id, list(feature ORDER BY feature) AS selected, list(x ORDER BY feature) AS features, y AS label
FROM labelled JOIN ranked USING (feature) WHERE place <= 32 GROUP BY vec_id, y
