-- uses: category_sales
SELECT (row_number() OVER (ORDER BY round(item_revenue, 2) DESC NULLS LAST, category))::INTEGER
           AS category_rank,
       category
FROM category_sales
QUALIFY category_rank <= 20
