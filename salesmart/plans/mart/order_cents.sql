-- uses: typed_order_payments
-- The payments of each order id in whole cents.
SELECT order_id, sum(as_cents(payment_value))::BIGINT AS cents
FROM typed_order_payments
GROUP BY ALL
