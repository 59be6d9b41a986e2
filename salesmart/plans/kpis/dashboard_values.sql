-- uses: state_totals, delivery_hist, top_category_names, cohort_matrix_person
WITH states AS (
    SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_state NULLS LAST) - 1
              AS nth
    FROM state_totals
), cohorts AS (
    SELECT *, row_number() OVER (ORDER BY cohort_month) - 1 AS nth FROM cohort_matrix_person
)
SELECT document, field, outer_index::INTEGER AS outer_index, inner_index::INTEGER AS inner_index,
       text_value, number_value::DOUBLE AS number_value
FROM (
    SELECT 'state_totals', 'customer_state', nth, 0, customer_state, NULL FROM states
    UNION ALL
    SELECT 'state_totals', unnest(['revenue', 'orders', 'customers', 'aov', 'delivery_days']),
           nth, 0, NULL, unnest([revenue, orders, customers, aov, delivery_days]) FROM states
    UNION ALL
    SELECT 'delivery_hist', unnest(['bin_start', 'bin_end', 'orders']), bin_start / 2, 0, NULL,
           unnest([bin_start, bin_end, orders]) FROM delivery_hist
    UNION ALL
    SELECT 'top_categories', 'name', category_rank - 1, 0, category, NULL FROM top_category_names
    UNION ALL
    SELECT 'cohort_matrix', 'cohort_months', nth, 0, cohort_month::VARCHAR, NULL FROM cohorts
    UNION ALL
    SELECT 'cohort_matrix', 'months_since', range, 0, NULL, range FROM range(13)
    UNION ALL
    SELECT 'cohort_matrix', 'matrix', nth, unnest(range(13)), NULL, unnest(active_customers)
    FROM cohorts
) scalars(document, field, outer_index, inner_index, text_value, number_value)
