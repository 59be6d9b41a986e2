-- uses: person_orders, dim_date
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY paid_cents) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_unique_id,
           ((FROM dim_date SELECT max(date_key)) - max(purchase_date_key))::INTEGER AS recency_days,
           count(*) AS orders, sum(paid)::BIGINT AS paid_cents
    FROM person_orders
    GROUP BY customer_unique_id
)
