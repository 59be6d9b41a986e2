-- uses: labelled_fact
SELECT seller_id, s.seller_state, count(order_id) AS order_items, sum(item_price) AS item_revenue,
       count(DISTINCT customer_unique_id) AS persons,
       avg((order_delivered_carrier_ts > shipping_limit_ts)::INTEGER) AS late_handover_rate,
       count(DISTINCT order_id) AS orders,
       avg(is_late::INTEGER) FILTER (nth = 1) AS late_delivery_rate,
       avg(review_score_avg) FILTER (nth = 1) AS review_score
FROM (SELECT DISTINCT * FROM raw_sellers) s
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY seller_id, order_id) AS nth
           FROM labelled_fact) USING (seller_id)
GROUP BY ALL
