-- uses: status_changes
SELECT order_id, (row_number() OVER in_time)::INTEGER AS version, status, changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM (FROM status_changes
      QUALIFY status IS DISTINCT FROM
          lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, update_id))
WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at, update_id)
