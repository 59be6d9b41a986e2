-- uses: labelled_fact
SELECT seller_state, customer_state, count(*) AS orders, avg(delivery_days) AS mean_days,
       quantile_cont(delivery_days, 0.5) AS median_days,
       quantile_cont(delivery_days, 0.9) AS p90_days, avg(is_late::INTEGER) AS late_rate
FROM (SELECT DISTINCT order_id, seller_state, customer_state, delivery_days, is_late
      FROM labelled_fact)
WHERE delivery_days >= 0 AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL
