-- Each changed order as its winning change left it.
SELECT order_id, customer_id, order_status,
       as_time(order_purchase_timestamp) AS order_purchase_ts,
       as_time(order_approved_at) AS order_approved_ts,
       as_time(order_delivered_carrier_date) AS order_delivered_carrier_ts,
       as_time(order_delivered_customer_date) AS order_delivered_customer_ts,
       as_time(order_estimated_delivery_date) AS order_estimated_delivery_ts,
       update_id AS last_update_id, is_deleted
FROM raw_order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
