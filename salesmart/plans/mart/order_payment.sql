-- uses: typed_order_payments
SELECT order_id, sum(payment_value) AS payment_total, count(*) AS payment_rows
FROM typed_order_payments
GROUP BY ALL
