-- uses: judged_fact
SELECT *, count(*) AS fact_rows
FROM (
    SELECT 'date' AS dimension, purchase_date_key::VARCHAR AS key_value
    FROM judged_fact WHERE no_date
    UNION ALL SELECT 'customer', customer_id FROM judged_fact WHERE unknown_customer
    UNION ALL SELECT 'product', product_id FROM judged_fact WHERE unknown_product
    UNION ALL SELECT 'seller', seller_id FROM judged_fact WHERE unknown_seller
)
GROUP BY ALL
