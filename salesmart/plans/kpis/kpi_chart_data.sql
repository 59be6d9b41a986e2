-- uses: monthly_revenue, top_categories, cohort_offsets
SELECT 'revenue_by_month' AS chart, strftime(month_start, '%Y-%m') AS label,
       NULL::BIGINT AS month_offset, revenue AS value, rev_roll3 AS trend
FROM monthly_revenue
UNION ALL
SELECT 'top_categories_revenue', category, NULL, revenue, NULL FROM top_categories
UNION ALL
SELECT 'cohort_activity_heatmap', cohort_ym, month_offset, coalesce(active_customers, 0), NULL
FROM (SELECT cohort_ym, unnest((FROM cohort_offsets SELECT list(DISTINCT month_offset)))
                 AS month_offset
      FROM (SELECT DISTINCT cohort_ym FROM cohort_offsets))
LEFT JOIN cohort_offsets USING (cohort_ym, month_offset)
