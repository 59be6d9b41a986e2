-- uses: judged_fact
SELECT test_name, failing_rows, if(failing_rows > 0, 'FAIL', 'PASS') AS status
FROM (
    SELECT count(DISTINCT (order_id, order_item_id)) FILTER (duplicate_key)
               AS "fact_pk_unique (order_id, order_item_id)",
           count(*) FILTER (negative_money) AS no_negative_money,
           count(*) FILTER (no_date) AS purchase_date_key_exists_in_dim_date,
           count(*) FILTER (unknown_customer) AS customer_fk_exists,
           count(*) FILTER (unknown_product) AS product_fk_exists,
           count(*) FILTER (unknown_seller) AS seller_fk_exists,
           count(*) FILTER (review_range) AS review_score_avg_in_1_to_5
    FROM judged_fact
) UNPIVOT (failing_rows FOR test_name IN (COLUMNS(*)))
