-- uses: person_orders, dim_date
SELECT strftime(cohort_month, '%Y-%m') AS cohort_ym, month_offset, cohort_size,
       coalesce(paid, 0)::BIGINT AS revenue_cents,
       sum(revenue_cents) OVER (PARTITION BY cohort_month ORDER BY month_offset) / 100 / cohort_size
           AS value_per_person
FROM (SELECT *, unnest(range(13)) AS month_offset
      FROM (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
            FROM person_orders GROUP BY ALL))
LEFT JOIN (SELECT cohort_month, date_diff('month', cohort_month, purchase_date_key) AS month_offset,
                  sum(paid) AS paid
           FROM person_orders GROUP BY ALL) USING (cohort_month, month_offset)
WHERE month_offset <= date_diff('month', cohort_month, (FROM dim_date SELECT max(date_key)))
