-- uses: typed_order_items, order_cents
SELECT order_id,
       CASE WHEN billed_cents IS NULL THEN 'no_items'
            WHEN paid_cents IS NULL THEN 'no_payment'
            WHEN paid_cents > billed_cents + 1 THEN 'overpaid'
            WHEN paid_cents < billed_cents - 1 THEN 'underpaid' END AS finding,
       billed_cents, paid_cents
FROM (SELECT DISTINCT order_id FROM raw_orders)
LEFT JOIN (SELECT order_id,
                  sum(coalesce(as_cents(price), 0) + coalesce(as_cents(freight_value), 0))::BIGINT
                      AS billed_cents
           FROM typed_order_items GROUP BY ALL) USING (order_id)
LEFT JOIN (SELECT order_id, coalesce(cents, 0) AS paid_cents FROM order_cents) USING (order_id)
WHERE finding IS NOT NULL
