SELECT review_id, order_id, as_integer(review_score) AS review_score,
       as_time(review_creation_date) AS review_creation_ts,
       as_time(review_answer_timestamp) AS review_answer_ts
FROM raw_order_reviews
