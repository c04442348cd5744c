WITH
-- include: passenger_categories
SELECT column_name, place, category, value_count, count(*) OVER (PARTITION BY column_name) AS distinct_count
FROM categories QUALIFY place <= 5
