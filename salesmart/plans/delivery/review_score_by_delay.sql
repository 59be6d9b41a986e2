-- uses: unique_orders, order_review
SELECT (order_delivered_customer_ts::DATE - order_estimated_delivery_ts::DATE)::INTEGER
           AS delay_days,
       count(*) AS orders, avg(review_score_avg) AS mean_score,
       avg((review_score_avg <= 2)::INTEGER) AS low_score_rate
FROM unique_orders JOIN order_review USING (order_id)
WHERE delay_days IS NOT NULL AND review_score_avg BETWEEN 1 AND 5
GROUP BY ALL
