-- uses: unique_orders, order_cents, dim_date
WITH daily AS (
    SELECT customer_state, purchase_date_key AS date_key, sum(cents) AS cents
    FROM unique_orders LEFT JOIN order_cents USING (order_id)
    WHERE customer_state IS NOT NULL AND purchase_date_key IS NOT NULL
    GROUP BY ALL
), to_date AS (
    SELECT customer_state, date_key, coalesce(cents, 0)::BIGINT AS revenue_cents,
           (sum(revenue_cents) OVER (PARTITION BY customer_state, date_trunc('month', date_key)
                                     ORDER BY date_key))::BIGINT AS mtd_cents,
           (sum(revenue_cents) OVER (PARTITION BY customer_state, year(date_key)
                                     ORDER BY date_key))::BIGINT AS ytd_cents
    FROM (SELECT customer_state, unnest((FROM dim_date SELECT list(date_key))) AS date_key
          FROM (SELECT DISTINCT customer_state FROM daily))
    LEFT JOIN daily USING (customer_state, date_key)
)
SELECT this.*, earlier.ytd_cents AS prior_ytd_cents
FROM to_date this
LEFT JOIN to_date earlier ON earlier.customer_state = this.customer_state
    AND earlier.date_key = (this.date_key - INTERVAL 1 YEAR)::DATE
