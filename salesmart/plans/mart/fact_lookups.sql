-- uses: fact_order_item
WITH by_value AS (
    SELECT key_column, key_value, count(*) AS order_items, count(DISTINCT order_id) AS orders,
           sum(payment_total) AS revenue
    FROM (SELECT * REPLACE (purchase_date_key::VARCHAR AS purchase_date_key) FROM fact_order_item)
        UNPIVOT (key_value FOR key_column
                 IN (purchase_date_key, customer_id, product_id, seller_id))
    GROUP BY ALL
)
SELECT key_column, 'busiest' AS probe, * EXCLUDE (key_column) FROM by_value
QUALIFY row_number() OVER (PARTITION BY key_column ORDER BY order_items DESC, key_value) = 1
UNION ALL
SELECT key_column, 'rarest', * EXCLUDE (key_column) FROM by_value
QUALIFY row_number() OVER (PARTITION BY key_column ORDER BY order_items, key_value) = 1
UNION ALL
SELECT 'all', 'all', NULL, count(*), count(DISTINCT order_id), sum(payment_total)
FROM fact_order_item
