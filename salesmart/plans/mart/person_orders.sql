-- uses: unique_orders, order_cents
-- The orders that have a person and a purchase time, with the person's cohort.
SELECT *, coalesce(cents, 0) AS paid,
       date_trunc('month', min(purchase_date_key) OVER (PARTITION BY customer_unique_id))::DATE
           AS cohort_month
FROM unique_orders LEFT JOIN order_cents USING (order_id)
WHERE customer_unique_id IS NOT NULL AND purchase_date_key IS NOT NULL
