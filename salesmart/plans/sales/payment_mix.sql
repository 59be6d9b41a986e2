-- uses: typed_order_payments, unique_orders
SELECT year_month, kind AS payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       sum(cents)::BIGINT AS value_cents,
       sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY year_month), 0) AS value_share,
       avg(payment_installments) AS mean_installments
FROM (SELECT *, coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS kind,
             coalesce(as_cents(payment_value), 0) AS cents
      FROM typed_order_payments)
JOIN unique_orders USING (order_id)
WHERE year_month IS NOT NULL
GROUP BY year_month, kind
