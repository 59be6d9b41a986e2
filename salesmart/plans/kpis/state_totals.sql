-- uses: unique_orders, typed_order_payments
-- Totals are whole millionths, so each ratio is a single division before it is rounded.
SELECT customer_state, round(sum(millionths) / 10000) / 100 AS revenue, count(*) AS orders,
       count(DISTINCT customer_unique_id) AS customers,
       round(sum(millionths) / (10000 * count(*))) / 100 AS aov,
       round(sum(epoch_us(order_delivered_customer_ts) - epoch_us(order_purchase_ts))
             / nullif(864000000 * count(o.delivery_days), 0)) / 100 AS delivery_days
FROM unique_orders o
LEFT JOIN (SELECT order_id, sum(TRY_CAST(payment_value * 1e6 AS BIGINT)) AS millionths
           FROM typed_order_payments GROUP BY ALL) USING (order_id)
WHERE has_customer
GROUP BY customer_state
