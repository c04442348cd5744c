WITH
records AS (
    SELECT NULL AS delivery_id, port, hometown, occupation FROM passengers
    UNION ALL SELECT DISTINCT delivery_id, port, hometown, occupation FROM passenger_batches
)
SELECT column_name, category, count(*) - count(delivery_id) AS fitted_count, count(delivery_id) AS new_count,
    fitted_count = 0 AS unseen, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM records UNPIVOT (category FOR column_name IN (port, hometown, occupation))
GROUP BY column_name, category
