SELECT product_id, product_category_name,
       as_integer(product_name_lenght) AS product_name_length,
       as_integer(product_description_lenght) AS product_description_length,
       as_integer(product_photos_qty) AS product_photos_qty,
       as_integer(product_weight_g) AS product_weight_g,
       as_integer(product_length_cm) AS product_length_cm,
       as_integer(product_height_cm) AS product_height_cm,
       as_integer(product_width_cm) AS product_width_cm
FROM raw_products
