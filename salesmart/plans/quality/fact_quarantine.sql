-- uses: judged_fact
SELECT coalesce(nullif(concat_ws(',',
           if(duplicate_key, 'duplicate_key', NULL),
           if(negative_money, 'negative_money', NULL),
           if(no_date, 'no_date', NULL),
           if(review_range, 'review_range', NULL),
           if(unknown_customer, 'unknown_customer', NULL),
           if(unknown_product, 'unknown_product', NULL),
           if(unknown_seller, 'unknown_seller', NULL)), ''), 'clean') AS reasons,
       count(*) AS fact_rows, count(DISTINCT order_id) AS orders, sum(item_price) AS item_total
FROM judged_fact
GROUP BY ALL
