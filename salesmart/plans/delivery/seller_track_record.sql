-- uses: unique_orders, typed_order_reviews
WITH sales AS (
    SELECT DISTINCT order_id, seller_id, order_purchase_ts, order_delivered_customer_ts, is_late
    FROM unique_orders JOIN raw_order_items USING (order_id)
    WHERE seller_id IS NOT NULL AND order_purchase_ts IS NOT NULL
), news AS (
    SELECT seller_id, order_purchase_ts AS known_at, true AS ordered FROM sales
    UNION ALL BY NAME
    SELECT seller_id, order_delivered_customer_ts AS known_at, true AS delivered, is_late
    FROM sales WHERE order_delivered_customer_ts >= order_purchase_ts
    UNION ALL BY NAME
    SELECT seller_id, review_answer_ts AS known_at, review_score AS score
    FROM sales JOIN typed_order_reviews USING (order_id) WHERE review_answer_ts >= order_purchase_ts
)
SELECT s.order_id, s.seller_id, s.order_purchase_ts, count(ordered) AS prior_orders,
       count(delivered) AS prior_deliveries, avg(n.is_late::INTEGER) AS late_rate,
       count(score) AS prior_reviews, avg(score) AS review_score
FROM sales s LEFT JOIN news n ON n.seller_id = s.seller_id AND n.known_at < s.order_purchase_ts
GROUP BY ALL
