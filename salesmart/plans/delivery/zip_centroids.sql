-- uses: usable_positions
SELECT zip_code_prefix, count(*) AS points, median(lat) AS lat, median(lng) AS lng
FROM usable_positions
WHERE zip_code_prefix IS NOT NULL
GROUP BY ALL
