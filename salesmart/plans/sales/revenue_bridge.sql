-- uses: labelled_fact
SELECT category,
       coalesce(sum(prior), 0)::BIGINT AS prior_cents,
       coalesce(sum(volume), 0)::BIGINT AS volume_cents,
       coalesce(sum(revenue - prior - volume), 0)::BIGINT AS price_cents,
       coalesce(sum(revenue) FILTER (prior IS NULL), 0)::BIGINT AS new_product_cents,
       coalesce(sum(prior) FILTER (revenue IS NULL), 0)::BIGINT AS dropped_product_cents,
       coalesce(sum(revenue), 0)::BIGINT AS revenue_cents
FROM (
    SELECT category,
           sum(cents) FILTER (year = 2017) AS prior, sum(1) FILTER (year = 2017) AS prior_units,
           sum(cents) FILTER (year = 2018) AS revenue, sum(1) FILTER (year = 2018) AS units,
           prior * (units - prior_units) // prior_units AS volume
    FROM (SELECT *, year(purchase_date_key) AS year, as_cents(item_price) AS cents
          FROM labelled_fact)
    WHERE product_id IS NOT NULL AND cents IS NOT NULL AND year IN (2017, 2018)
    GROUP BY category, product_id
)
GROUP BY category
