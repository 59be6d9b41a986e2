-- uses: typed_order_items
SELECT order_id, order_item_id, product_id, price, median(price) OVER product AS median_price,
       price / median_price AS ratio
FROM typed_order_items
WHERE product_id IS NOT NULL AND price > 0
WINDOW product AS (PARTITION BY product_id)
QUALIFY count(*) OVER product >= 5 AND (price > 5 * median_price OR price * 5 < median_price)
