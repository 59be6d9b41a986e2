-- uses: unique_orders
SELECT year_month, count(*) AS purchased, count(approval) AS approved, count(handling) AS shipped,
       count(transit) AS delivered,
       count(*) FILTER (lower(trim(order_status, ' ')) = 'canceled') AS canceled,
       median(approval) * 24 AS approval_hours, median(handling) * 24 AS handling_hours,
       median(transit) * 24 AS transit_hours
FROM (
    SELECT *, if(first >= 0, first, NULL) AS approval,
           if(first >= 0 AND second >= 0, second, NULL) AS handling,
           if(first >= 0 AND second >= 0 AND third >= 0, third, NULL) AS transit
    FROM (SELECT *, as_days(order_approved_ts - order_purchase_ts) AS first,
                 as_days(order_delivered_carrier_ts - order_approved_ts) AS second,
                 as_days(order_delivered_customer_ts - order_delivered_carrier_ts) AS third
          FROM unique_orders)
)
WHERE year_month IS NOT NULL
GROUP BY year_month
