-- uses: typed_orders, current_orders
SELECT column_name, change, count(DISTINCT order_id) AS orders
FROM (
    SELECT order_id, CASE WHEN old.name = new.name THEN old.name END AS column_name,
           CASE WHEN old.name IS NULL THEN 'added'
                WHEN new.name IS NULL THEN 'removed'
                WHEN old.value IS NOT DISTINCT FROM new.value THEN NULL
                WHEN old.value IS NULL THEN 'filled'
                WHEN new.value IS NULL THEN 'cleared'
                ELSE 'replaced' END AS change
    FROM (FROM (SELECT COLUMNS(*)::VARCHAR FROM typed_orders)
          UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (order_id))))) AS old
    FULL JOIN (FROM (SELECT COLUMNS(* EXCLUDE (last_update_id))::VARCHAR FROM current_orders)
               UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (order_id))))) AS new
         USING (order_id, name)
)
WHERE change IS NOT NULL
GROUP BY ALL
