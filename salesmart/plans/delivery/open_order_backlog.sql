-- uses: unique_orders, dim_date
SELECT customer_state, date_key, count(*) FILTER (is_open) AS open_orders,
       count(*) FILTER (is_open AND promised <= date_key) AS overdue_orders
FROM (
    SELECT *, purchase_date_key <= date_key AND coalesce(date_key < delivered, true) AS is_open
    FROM (SELECT customer_state, purchase_date_key, order_delivered_customer_ts::DATE AS delivered,
                 order_estimated_delivery_ts::DATE AS promised,
                 unnest((FROM dim_date SELECT list(date_key))) AS date_key
          FROM unique_orders
          WHERE purchase_date_key IS NOT NULL AND customer_state IS NOT NULL
              AND coalesce(lower(trim(order_status, ' ')), '') NOT IN ('canceled', 'unavailable'))
)
GROUP BY ALL
