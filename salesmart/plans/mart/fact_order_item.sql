-- uses: typed_orders, typed_order_items, order_payment, order_review
SELECT order_id, order_item_id, customer_id, product_id, seller_id,
       order_purchase_ts::DATE AS purchase_date_key, order_status, shipping_limit_ts,
       COLUMNS('^order_(approved|delivered|estimated)'),
       price AS item_price, freight_value, payment_total, review_score_avg
FROM typed_orders
LEFT JOIN order_payment USING (order_id)
LEFT JOIN order_review USING (order_id)
JOIN typed_order_items USING (order_id)
