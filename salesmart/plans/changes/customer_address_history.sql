-- uses: person_orders
WITH moves AS (
    SELECT *, [customer_zip_code_prefix, customer_state] IS DISTINCT FROM
              lag([customer_zip_code_prefix, customer_state])
              OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_ts, order_id) AS moved
    FROM person_orders
), numbered AS (
    SELECT *, (count(*) FILTER (moved) OVER (PARTITION BY customer_unique_id
                                             ORDER BY order_purchase_ts, order_id))::INTEGER
               AS version
    FROM moves
)
SELECT customer_unique_id, version, customer_zip_code_prefix, customer_state,
       min(order_purchase_ts) AS valid_from,
       lead(min(order_purchase_ts)) OVER (PARTITION BY customer_unique_id ORDER BY version)
           AS valid_to,
       count(*) AS orders
FROM numbered
GROUP BY 1, 2, 3, 4
