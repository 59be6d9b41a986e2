-- uses: fact_order_item
SELECT year(purchase_date_key) AS year, month(purchase_date_key) AS month,
       count(*) AS order_items, sum(payment_total) AS revenue
FROM fact_order_item
WHERE year(purchase_date_key) = 2018
GROUP BY ALL
