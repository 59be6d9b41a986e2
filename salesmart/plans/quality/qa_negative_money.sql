-- uses: fact_order_item
FROM fact_order_item WHERE least(item_price, freight_value, payment_total) < 0
