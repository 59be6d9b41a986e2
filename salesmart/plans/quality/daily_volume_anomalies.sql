-- uses: unique_orders, dim_date
WITH days AS (
    SELECT date_key, day_of_week, count(order_id) AS orders
    FROM dim_date LEFT JOIN unique_orders ON date_key = purchase_date_key
    GROUP BY ALL
), compared AS (
    SELECT d.date_key, d.orders, other.orders AS other_orders
    FROM days d JOIN days other USING (day_of_week)
    WHERE other.date_key != d.date_key AND other.orders > 0
    QUALIFY row_number() OVER (
        PARTITION BY d.date_key
        ORDER BY other.date_key > d.date_key, abs(other.date_key - d.date_key)) <= 8
)
SELECT date_key, orders, median(other_orders) AS expected_orders,
       CASE WHEN orders > expected_orders THEN 'spike' ELSE 'drop' END AS verdict
FROM compared
GROUP BY date_key, orders
HAVING abs(orders - expected_orders) > greatest(3 * sqrt(expected_orders + 1), expected_orders / 2)
