-- uses: fact_order_item
-- The fact rows, each with one verdict per data test.
SELECT *,
       count(*) OVER (PARTITION BY order_id, order_item_id) > 1 AS duplicate_key,
       coalesce(least(item_price, freight_value, payment_total) < 0, false) AS negative_money,
       purchase_date_key IS NULL AS no_date,
       coalesce(review_score_avg NOT BETWEEN 1 AND 5, false) AS review_range,
       NOT EXISTS (FROM raw_customers d WHERE d.customer_id = f.customer_id) AS unknown_customer,
       NOT EXISTS (FROM raw_products d WHERE d.product_id = f.product_id) AS unknown_product,
       NOT EXISTS (FROM raw_sellers d WHERE d.seller_id = f.seller_id) AS unknown_seller
FROM fact_order_item f
