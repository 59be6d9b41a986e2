-- uses: labelled_fact
SELECT order_id, order_item_id, product_id, seller_id, year_month, customer_unique_id,
       customer_state, seller_state, category, item_price,
       payment_total * CASE WHEN sum(weight) OVER same_order = 0 THEN 1 / count(*) OVER same_order
                            ELSE weight / sum(weight) OVER same_order END AS allocated_payment
FROM (SELECT *, greatest(item_price, 0) + greatest(freight_value, 0) AS weight FROM labelled_fact)
WINDOW same_order AS (PARTITION BY order_id)
