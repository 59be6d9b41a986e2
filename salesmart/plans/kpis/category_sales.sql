-- uses: fact_order_item, product_categories
-- Sales per category. A repeated product row multiplies its fact rows.
SELECT label AS category, sum(payment_total) AS revenue, sum(item_price) AS item_revenue
FROM fact_order_item JOIN raw_products USING (product_id) JOIN product_categories USING (product_id)
GROUP BY ALL
