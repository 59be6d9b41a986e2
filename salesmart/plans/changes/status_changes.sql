-- Each change once, with its normalised status.
SELECT DISTINCT update_id, order_id, changed_at,
       if(is_deleted, 'deleted', coalesce(nullif(lower(trim(order_status, ' ')), ''), 'unknown'))
           AS status
FROM raw_order_updates
