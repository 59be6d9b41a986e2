SELECT table_name, used.column_name, raw_key, min(known_key) AS repaired_key, affected_rows
FROM (
    SELECT *, count(*) AS affected_rows
    FROM (
        SELECT 'order_items' AS table_name, 'order_id' AS column_name, order_id AS raw_key
        FROM raw_order_items
        UNION ALL SELECT 'order_items', 'product_id', product_id FROM raw_order_items
        UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM raw_order_items
        UNION ALL SELECT 'order_payments', 'order_id', order_id FROM raw_order_payments
        UNION ALL SELECT 'order_reviews', 'order_id', order_id FROM raw_order_reviews
        UNION ALL SELECT 'orders', 'customer_id', customer_id FROM raw_orders
    )
    GROUP BY ALL
) used
JOIN (
    SELECT 'order_id' AS column_name, order_id AS known_key FROM raw_orders
    UNION SELECT 'customer_id', customer_id FROM raw_customers
    UNION SELECT 'product_id', product_id FROM raw_products
    UNION SELECT 'seller_id', seller_id FROM raw_sellers
) known
  ON used.column_name = known.column_name
 AND lower(trim(raw_key, ' ')) = lower(trim(known_key, ' '))
GROUP BY ALL
HAVING count(*) = 1 AND repaired_key <> raw_key
