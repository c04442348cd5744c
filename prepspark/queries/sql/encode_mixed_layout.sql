WITH
encoded AS (
    SELECT o_orderkey::DOUBLE AS order_key,
        nullif(count(o_custkey) OVER (PARTITION BY o_custkey), 0) / count(o_custkey) OVER () AS customer_share,
        if(o_orderstatus IS NULL, NULL, dense_rank() OVER (ORDER BY o_orderstatus NULLS LAST) - 1) AS status_code,
        CASE WHEN isfinite(o_totalprice) THEN o_totalprice END AS price
    FROM orders
)
SELECT unnest([1, 2, 3, 4]) AS column_no,
    unnest(['o_orderkey', 'o_custkey', 'o_orderstatus', 'o_totalprice']) AS column_name,
    unnest(['keep', 'frequency', 'label', 'keep']) AS strategy,
    unnest([count(order_key), count(customer_share), count(status_code), count(price)]) AS value_count,
    unnest([favg(order_key), favg(customer_share), favg(status_code), favg(price)]) AS mean_value
FROM encoded
UNION ALL
SELECT 4 + row_number() OVER (ORDER BY o_orderpriority)::INT, 'o_orderpriority_' || o_orderpriority, 'onehot',
    (SELECT count(*) FROM orders), count(*) / (SELECT count(*) FROM orders)
FROM orders WHERE o_orderpriority IS NOT NULL GROUP BY o_orderpriority
