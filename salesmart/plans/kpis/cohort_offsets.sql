-- uses: fact_order_item
SELECT strftime(first_day, '%Y-%m') AS cohort_ym,
       date_diff('month', first_day, purchase_date_key) AS month_offset,
       count(DISTINCT customer_id) AS active_customers
FROM (SELECT *, min(purchase_date_key) OVER (PARTITION BY customer_id) AS first_day
      FROM fact_order_item WHERE customer_id IS NOT NULL)
WHERE month_offset <= 12
GROUP BY ALL
