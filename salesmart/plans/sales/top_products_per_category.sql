-- uses: labelled_fact
SELECT year, category,
       (row_number() OVER (PARTITION BY year, category
                           ORDER BY revenue_cents DESC, product_id))::INTEGER AS product_rank,
       product_id, revenue_cents, order_items
FROM (SELECT year(purchase_date_key) AS year, category, product_id,
             sum(as_cents(item_price))::BIGINT AS revenue_cents, count(*) AS order_items
      FROM labelled_fact
      WHERE product_id IS NOT NULL AND item_price IS NOT NULL AND purchase_date_key IS NOT NULL
      GROUP BY ALL)
QUALIFY product_rank <= 5
