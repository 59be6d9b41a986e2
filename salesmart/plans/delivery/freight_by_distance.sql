-- uses: labelled_fact, zip_centroids
SELECT (floor(km / 100) * 100)::INTEGER AS band_start_km, count(*) AS order_items,
       avg(km) AS mean_km, avg(freight_value) AS mean_freight,
       avg(delivery_days) AS mean_delivery_days
FROM (
    SELECT freight_value, delivery_days,
           2 * 6371 * asin(sqrt(sin(radians(c.lat - s.lat) / 2) ** 2 + cos(radians(c.lat))
               * cos(radians(s.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2)) AS km
    FROM labelled_fact
    LEFT JOIN zip_centroids s ON s.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN zip_centroids c ON c.zip_code_prefix = customer_zip_code_prefix
)
GROUP BY ALL
