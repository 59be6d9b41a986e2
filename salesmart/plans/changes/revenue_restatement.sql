-- uses: unique_orders, current_orders, order_cents
SELECT year_month, count(was_in) AS orders_before, count(is_in) AS orders_after,
       coalesce(sum(cents) FILTER (was_in), 0)::BIGINT AS before_cents,
       coalesce(sum(cents) FILTER (was_in IS NULL), 0)::BIGINT AS added_cents,
       coalesce(sum(cents) FILTER (is_in IS NULL), 0)::BIGINT AS removed_cents,
       coalesce(sum(cents) FILTER (is_in), 0)::BIGINT AS after_cents
FROM (SELECT order_id, year_month, true AS was_in FROM unique_orders)
FULL JOIN (SELECT order_id, strftime(order_purchase_ts, '%Y-%m') AS year_month, true AS is_in
           FROM current_orders) USING (order_id, year_month)
LEFT JOIN order_cents USING (order_id)
WHERE year_month IS NOT NULL
GROUP BY year_month
