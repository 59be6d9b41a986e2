SELECT * REPLACE (as_double(geolocation_lat) AS geolocation_lat,
                  as_double(geolocation_lng) AS geolocation_lng)
FROM raw_geolocation
