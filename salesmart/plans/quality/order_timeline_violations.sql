-- uses: typed_orders
WITH steps AS (
    SELECT order_id, unnest([1, 2, 3, 4]) AS place,
           unnest(['purchase', 'approved', 'carrier', 'delivered']) AS step,
           unnest([order_purchase_ts, order_approved_ts, order_delivered_carrier_ts,
                   order_delivered_customer_ts]) AS moment
    FROM (SELECT DISTINCT * FROM typed_orders)
)
SELECT order_id, earlier.step AS earlier_step, later.step AS later_step,
       as_days(earlier.moment - later.moment) * 24 AS hours_reversed
FROM steps earlier JOIN steps later USING (order_id)
WHERE earlier.place < later.place AND later.moment < earlier.moment
