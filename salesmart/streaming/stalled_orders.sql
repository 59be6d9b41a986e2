-- uses: status_changes
SELECT update_id, order_id, status, changed_at AS stalled_since,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS resolved_at
FROM status_changes
QUALIFY status IN ('created', 'approved', 'shipped')
    AND coalesce(resolved_at, max(changed_at) OVER ()) > changed_at + INTERVAL 7 DAY
