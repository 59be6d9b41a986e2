-- uses: unique_orders
SELECT start::DOUBLE AS bin_start, start::DOUBLE + 2 AS bin_end, count(order_id) AS orders
FROM range(0, 60, 2) bins(start)
LEFT JOIN unique_orders ON delivery_days >= start AND (delivery_days < start + 2 OR start = 58)
GROUP BY start
