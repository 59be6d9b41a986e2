-- uses: fact_order_item, changed_orders
FROM fact_order_item ANTI JOIN changed_orders USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (order_purchase_ts, price, last_update_id, is_deleted, payment_rows,
                  first_review_created_ts),
       order_purchase_ts::DATE AS purchase_date_key, price AS item_price
FROM changed_orders
JOIN typed_order_items USING (order_id)
LEFT JOIN order_payment USING (order_id)
LEFT JOIN order_review USING (order_id)
WHERE NOT is_deleted
