-- uses: fact_order_item
SELECT product_id, revenue_cents, product_rank, through / total AS cumulative_share,
       CASE WHEN (through - revenue_cents) * 100 < total * 80 THEN 'A'
            WHEN (through - revenue_cents) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER falling AS product_rank, sum(revenue_cents) OVER falling AS through,
           sum(revenue_cents) OVER () AS total
    FROM (SELECT product_id, sum(as_cents(item_price))::BIGINT AS revenue_cents
          FROM fact_order_item WHERE product_id IS NOT NULL AND item_price >= 0.01 GROUP BY ALL)
    WINDOW falling AS (ORDER BY revenue_cents DESC, product_id)
)
