-- uses: person_orders, dim_date
WITH persons AS (
    SELECT (coalesce(dates[2], (SELECT max(date_key) FROM dim_date)) - dates[1])::INTEGER AS days,
           dates[2] IS NOT NULL AS has_returned
    FROM (SELECT list_sort(list(DISTINCT purchase_date_key)) AS dates
          FROM person_orders
          GROUP BY customer_unique_id)
)
SELECT *, 1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS returned_share
FROM (
    SELECT days, (SELECT count(*) FROM persons WHERE persons.days >= p.days) AS at_risk,
           count(*) AS returned
    FROM persons p
    WHERE has_returned
    GROUP BY days
)
