-- uses: product_categories
-- Frequent sets grow by one greater category at a time, together with their baskets.
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, label FROM raw_order_items JOIN product_categories USING (product_id)
    WHERE order_id IS NOT NULL AND label != 'unknown'
), baskets AS (
    SELECT count(DISTINCT order_id) AS total FROM members
), grown(order_id, categories) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM members
    UNION ALL
    SELECT order_id, list_append(categories, label) AS larger
    FROM grown JOIN members USING (order_id)
    WHERE len(categories) = 0 OR label > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) >= (FROM baskets SELECT greatest(5, total / 1000))
)
SELECT categories, len(categories)::INTEGER AS set_size, count(*) AS orders,
       count(*) / (FROM baskets SELECT total) AS support
FROM grown
WHERE len(categories) > 0
GROUP BY categories
