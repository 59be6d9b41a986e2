-- uses: unique_orders, typed_order_reviews
SELECT o.order_id, order_purchase_ts, r.order_id IS NOT NULL AS reviewed, review_id, review_score,
       review_creation_ts
FROM unique_orders o
LEFT JOIN typed_order_reviews r ON r.order_id = o.order_id
    AND review_creation_ts BETWEEN order_purchase_ts AND order_purchase_ts + INTERVAL 30 DAY
WHERE order_purchase_ts IS NOT NULL
