SELECT order_id, order_item_id, count(*) AS item_rows, count(DISTINCT item) AS versions,
       concat_ws(',',
                 CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
                 CASE WHEN count(DISTINCT [seller_id]) > 1 THEN 'seller_id' END,
                 CASE WHEN count(DISTINCT [shipping_limit_date]) > 1 THEN 'shipping_limit_date' END,
                 CASE WHEN count(DISTINCT [price]) > 1 THEN 'price' END,
                 CASE WHEN count(DISTINCT [freight_value]) > 1 THEN 'freight_value' END
       ) AS differing_columns
FROM raw_order_items item
WHERE order_id IS NOT NULL
GROUP BY order_id, order_item_id
HAVING count(*) > 1
