-- uses: person_orders, dim_date
SELECT date_key,
       count(DISTINCT person) FILTER (first_day = date_key) AS new_persons,
       count(DISTINCT person) FILTER (bought = date_key) AS active_1d,
       count(DISTINCT person) FILTER (bought > date_key - 30) AS active_30d,
       count(DISTINCT person) AS active_90d
FROM dim_date
LEFT JOIN (SELECT customer_unique_id AS person, purchase_date_key AS bought,
                  min(purchase_date_key) OVER (PARTITION BY customer_unique_id) AS first_day
           FROM person_orders) ON bought <= date_key AND bought > date_key - 90
GROUP BY date_key
