WITH
known AS (
    SELECT ['profiling', 'imputation', 'outlier', 'encoding', 'transformation', 'dimensionality', 'sampling']
        AS all_stages
),
bracketed AS (
    SELECT upload_id, strpos(requested_stages, '[') AS opens, strpos(requested_stages, ']') AS closes,
        CASE WHEN opens > 0 AND closes > opens THEN requested_stages[opens + 1:closes - 1] END AS listed
    FROM uploads
),
named AS (
    SELECT upload_id, all_stages,
        NOT coalesce(regexp_full_match(listed,
            $$[[:space:]]*(('[^'"\\]*'|"[^'"\\]*")[[:space:]]*,[[:space:]]*)*('[^'"\\]*'|"[^'"\\]*")?[[:space:]]*$$
        ), false) AS fallback,
        list_transform(regexp_extract_all(listed, $$['"][[:space:]]*([^'"]*?)[[:space:]]*['"]$$, 1),
            lambda name: lower(name)) AS names,
        list_filter(names, lambda name, place: name IN all_stages AND list_position(names, name) = place) AS chosen
    FROM bracketed, known
)
SELECT upload_id,
    CASE WHEN fallback THEN all_stages WHEN 'profiling' IN chosen THEN chosen
        ELSE ['profiling'] || chosen END AS stages,
    fallback
FROM named
