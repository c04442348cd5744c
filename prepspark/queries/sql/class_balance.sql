WITH
classes AS (SELECT defect, count(*) AS class_count FROM inspections WHERE defect IS NOT NULL GROUP BY defect),
overall AS (
    SELECT (SELECT count(*) FROM inspections) AS n,
        (200 * max(class_count) + min(class_count)) // (2 * min(class_count)) / 100 AS imbalance_ratio
    FROM classes
)
SELECT defect, class_count, (20000 * class_count + n) // (2 * n) / 100 AS class_pct,
    row_number() OVER (ORDER BY class_count, defect) = 1 AS is_minority,
    row_number() OVER (ORDER BY class_count DESC, defect) = 1 AS is_majority,
    imbalance_ratio, imbalance_ratio > 1.5 AS is_imbalanced
FROM classes, overall
