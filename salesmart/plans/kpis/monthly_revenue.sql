-- uses: fact_order_item
SELECT *, avg(revenue) OVER (ORDER BY month_start ROWS 2 PRECEDING) AS rev_roll3
FROM (SELECT date_trunc('month', purchase_date_key)::TIMESTAMP AS month_start,
             sum(payment_total) AS revenue
      FROM fact_order_item WHERE purchase_date_key IS NOT NULL GROUP BY ALL)
