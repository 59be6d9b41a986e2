-- uses: fact_order_item, unique_orders, product_categories
-- The fact rows with everything that can be looked up for them.
SELECT f.*, year_month, customer_unique_id, customer_state, customer_zip_code_prefix, delivery_days,
       is_late, seller_state, seller_zip_code_prefix, coalesce(label, 'unknown') AS category
FROM fact_order_item f
JOIN unique_orders USING (order_id)
LEFT JOIN (SELECT DISTINCT * FROM raw_sellers) USING (seller_id)
LEFT JOIN product_categories USING (product_id)
