-- uses: unique_orders, typed_order_items, order_payment, order_review
SELECT order_id, customer_unique_id, customer_state, purchase_date_key,
       coalesce(item_rows, 0) AS item_rows, coalesce(sellers, 0) AS sellers, item_total,
       freight_total, payment_total, review_score_avg, delivery_days, is_late
FROM unique_orders
LEFT JOIN (SELECT order_id, count(*) AS item_rows, count(DISTINCT seller_id) AS sellers,
                  sum(price) AS item_total, sum(freight_value) AS freight_total
           FROM typed_order_items GROUP BY ALL) USING (order_id)
LEFT JOIN order_payment USING (order_id)
LEFT JOIN order_review USING (order_id)
