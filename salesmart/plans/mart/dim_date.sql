-- uses: typed_orders
SELECT date_key, year(date_key) AS year, month(date_key) AS month, day(date_key) AS day,
       dayofweek(date_key) AS day_of_week, strftime(date_key, '%Y-%m') AS year_month
FROM (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date_key
    FROM (SELECT min(order_purchase_ts)::DATE AS first_day, max(order_purchase_ts)::DATE AS last_day
          FROM typed_orders)
)
