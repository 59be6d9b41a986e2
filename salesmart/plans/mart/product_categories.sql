-- uses: dim_product
-- Each product once, with its category's label.
SELECT DISTINCT product_id, coalesce(nullif(trim(category_en, ' '), ''), 'unknown') AS label
FROM dim_product
