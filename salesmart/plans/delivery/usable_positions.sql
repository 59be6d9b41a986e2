-- uses: typed_geolocation
-- The distinct coordinate pairs of each prefix that lie on the globe and are not (0, 0).
SELECT DISTINCT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat,
       geolocation_lng AS lng
FROM typed_geolocation
WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
