-- uses: category_sales
SELECT category,
       (row_number() OVER (ORDER BY round(revenue, 2) DESC NULLS LAST, category))::INTEGER
           AS revenue_rank,
       revenue,
       '$' || CASE WHEN abs(revenue) < 1e3 THEN round_even(revenue, 0)::BIGINT::VARCHAR
                   WHEN abs(revenue) < 1e6 THEN round_even(revenue / 1e3, 0)::BIGINT || 'K'
                   WHEN abs(revenue) < 1e9 THEN printf('%.1fM', round_even(revenue / 1e5, 0) / 10)
                   ELSE printf('%.1fB', round_even(revenue / 1e8, 0) / 10) END AS revenue_label
FROM category_sales
QUALIFY revenue_rank <= 15
