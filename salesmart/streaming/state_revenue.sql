-- uses: typed_order_payments, unique_orders
SELECT year_month, customer_state, count(*) AS payments, sum(payment_value) AS revenue
FROM typed_order_payments JOIN unique_orders USING (order_id)
WHERE year_month IS NOT NULL
GROUP BY ALL
