-- uses: typed_orders
-- Each order once, with its customer and delivery outcome.
SELECT o.*, c.* EXCLUDE (customer_id), c.customer_id IS NOT NULL AS has_customer,
       order_purchase_ts::DATE AS purchase_date_key,
       strftime(order_purchase_ts, '%Y-%m') AS year_month,
       as_days(order_delivered_customer_ts - order_purchase_ts) AS delivery_days,
       order_delivered_customer_ts::DATE > order_estimated_delivery_ts::DATE AS is_late
FROM (SELECT DISTINCT * FROM typed_orders) o
LEFT JOIN (SELECT DISTINCT * FROM raw_customers) c ON c.customer_id = o.customer_id
