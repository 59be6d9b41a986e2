-- uses: fact_order_item, dim_category, dim_date
SELECT (FROM raw_order_items SELECT count(*)) AS stg_order_items, count(*) AS fact_order_items,
       sum((order_id IS NULL)::INTEGER)::BIGINT AS null_order_id,
       sum((customer_id IS NULL)::INTEGER)::BIGINT AS null_customer_id,
       sum((product_id IS NULL)::INTEGER)::BIGINT AS null_product_id,
       sum((seller_id IS NULL)::INTEGER)::BIGINT AS null_seller_id,
       (FROM dim_category SELECT count(*)) AS dim_category_rows,
       (FROM raw_products SELECT count(*)) AS dim_product_rows,
       (FROM raw_sellers SELECT count(*)) AS dim_seller_rows,
       (FROM raw_customers SELECT count(*)) AS dim_customer_rows,
       (FROM dim_date SELECT count(*)) AS dim_date_rows
FROM fact_order_item
