SELECT order_id, order_status, is_deleted, update_id AS last_update_id,
       changed_at AS last_changed_at, min(changed_at) OVER same_order AS first_changed_at,
       count(*) OVER same_order AS updates
FROM (SELECT DISTINCT * FROM raw_order_updates)
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
