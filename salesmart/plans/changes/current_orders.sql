-- uses: typed_orders, changed_orders
SELECT * EXCLUDE (is_deleted) FROM changed_orders WHERE NOT is_deleted
UNION ALL BY NAME
SELECT DISTINCT * FROM typed_orders ANTI JOIN changed_orders USING (order_id)
