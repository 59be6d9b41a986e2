-- uses: typed_order_reviews
SELECT order_id, avg(review_score) AS review_score_avg,
       min(review_creation_ts) AS first_review_created_ts
FROM typed_order_reviews
GROUP BY ALL
