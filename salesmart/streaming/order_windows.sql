-- uses: unique_orders
SELECT first_day::TIMESTAMP AS window_start, (first_day + 7)::TIMESTAMP AS window_end,
       customer_state, count(*) AS orders
FROM (SELECT customer_state, purchase_date_key - unnest(range(7))::INTEGER AS first_day
      FROM unique_orders WHERE purchase_date_key IS NOT NULL)
GROUP BY ALL
