-- uses: labelled_fact
SELECT grouping(year_month, customer_state, category)::INTEGER AS rolled_up, year_month,
       customer_state, category, count(*) AS order_items, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS persons, sum(item_price) AS item_revenue
FROM labelled_fact
GROUP BY CUBE (year_month, customer_state, category)
HAVING count(*) > 0
