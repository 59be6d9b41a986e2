-- uses: unique_orders, order_payment, order_review
SELECT order_id, order_item_id, customer_id, product_id, seller_id, purchase_date_key, order_status,
       as_time(shipping_limit_date) AS shipping_limit_ts,
       COLUMNS('^order_(approved|delivered|estimated)'),
       as_double(price) AS item_price, as_double(freight_value) AS freight_value,
       payment_total, review_score_avg
FROM (SELECT DISTINCT * FROM raw_order_items)
JOIN unique_orders USING (order_id)
LEFT JOIN order_payment USING (order_id)
LEFT JOIN order_review USING (order_id)
