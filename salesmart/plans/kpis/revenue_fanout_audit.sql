-- uses: fact_order_item
SELECT strftime(purchase_date_key, '%Y-%m') AS year_month, count(*) AS order_items,
       count(DISTINCT order_id) AS orders, sum(payment_total) AS item_grain_payment,
       sum(payment_total) FILTER (nth = 1) AS order_payment,
       sum(item_price + freight_value) AS item_gross, sum(item_price) AS item_price,
       sum(payment_total) / nullif(sum(payment_total) FILTER (nth = 1), 0) AS overstatement
FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS nth FROM fact_order_item)
WHERE purchase_date_key IS NOT NULL
GROUP BY 1
