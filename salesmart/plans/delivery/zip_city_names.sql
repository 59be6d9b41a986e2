SELECT zip_code_prefix, city_key, city_name,
       count(DISTINCT city_name) OVER same_form AS spellings,
       form_rows / count(*) OVER (PARTITION BY zip_code_prefix) AS share
FROM (
    SELECT *, count(*) OVER (PARTITION BY zip_code_prefix, city_key) AS form_rows,
           count(*) OVER (PARTITION BY zip_code_prefix, city_name) AS spelling_rows
    FROM (SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_city AS city_name,
                 trim(regexp_replace(lower(strip_accents(city_name)),
                                     '[[:space:]]+', ' ', 'g'), ' ')
                     AS city_key
          FROM raw_geolocation)
    WHERE zip_code_prefix IS NOT NULL AND city_key != ''
)
WINDOW same_form AS (PARTITION BY zip_code_prefix, city_key)
QUALIFY row_number() OVER (PARTITION BY zip_code_prefix
                           ORDER BY form_rows DESC, city_key, spelling_rows DESC, city_name) = 1
