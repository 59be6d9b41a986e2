-- uses: person_orders, dim_date
WITH active AS (
    SELECT DISTINCT customer_unique_id, cohort_month,
           date_trunc('month', purchase_date_key) AS month
    FROM person_orders
)
SELECT strftime(month, '%Y-%m') AS year_month,
       count(*) FILTER (month = cohort_month) AS new_persons,
       count(*) FILTER (is_active AND was_active) AS retained_persons,
       count(*) FILTER (was_active IS NULL AND month > cohort_month) AS returning_persons,
       count(*) FILTER (is_active IS NULL) AS lapsed_persons
FROM (SELECT *, true AS is_active FROM active)
FULL JOIN (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month), true AS was_active FROM active)
     USING (customer_unique_id, cohort_month, month)
WHERE month <= (SELECT max(date_key) FROM dim_date)
GROUP BY month
