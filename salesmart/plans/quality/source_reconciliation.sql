SELECT from_table, to_table, count(*) AS total_rows, count(*) - count(key) AS null_key_rows,
       count(key) FILTER (found IS NOT TRUE) AS unmatched_rows,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS unmatched_keys
FROM (
    SELECT 'order_items' AS from_table, 'orders' AS to_table, order_id AS key,
           order_id IN (SELECT order_id FROM raw_orders) AS found FROM raw_order_items
    UNION ALL SELECT 'order_payments', 'orders', order_id,
           order_id IN (SELECT order_id FROM raw_orders) FROM raw_order_payments
    UNION ALL SELECT 'order_reviews', 'orders', order_id,
           order_id IN (SELECT order_id FROM raw_orders) FROM raw_order_reviews
    UNION ALL SELECT 'orders', 'order_items', order_id,
           order_id IN (SELECT order_id FROM raw_order_items) FROM raw_orders
    UNION ALL SELECT 'orders', 'order_payments', order_id,
           order_id IN (SELECT order_id FROM raw_order_payments) FROM raw_orders
    UNION ALL SELECT 'orders', 'customers', customer_id,
           customer_id IN (SELECT customer_id FROM raw_customers) FROM raw_orders
    UNION ALL SELECT 'products', 'category_translation', product_category_name,
           product_category_name IN (SELECT product_category_name FROM raw_category_translation)
           FROM raw_products
    UNION ALL SELECT 'customers', 'geolocation', customer_zip_code_prefix,
           customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM raw_geolocation)
           FROM raw_customers
    UNION ALL SELECT 'sellers', 'geolocation', seller_zip_code_prefix,
           seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM raw_geolocation)
           FROM raw_sellers
)
GROUP BY ALL
