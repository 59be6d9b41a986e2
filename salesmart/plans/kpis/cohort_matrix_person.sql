-- uses: person_orders
SELECT cohort_month, list(persons ORDER BY month_offset) AS active_customers
FROM (
    SELECT cell.cohort_month, month_offset, count(DISTINCT customer_unique_id) AS persons
    FROM (SELECT cohort_month, unnest(range(13)) AS month_offset
          FROM (SELECT DISTINCT cohort_month FROM person_orders)) cell
    LEFT JOIN person_orders o ON o.cohort_month = cell.cohort_month
        AND date_diff('month', o.cohort_month, purchase_date_key) = month_offset
    GROUP BY ALL
)
GROUP BY ALL
