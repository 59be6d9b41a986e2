SELECT * REPLACE (as_integer(payment_installments) AS payment_installments,
                  as_double(payment_value) AS payment_value)
FROM raw_order_payments
