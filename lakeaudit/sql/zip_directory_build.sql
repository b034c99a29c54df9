-- One row per zip prefix: median position, commonest city and state.
WITH g AS (
  SELECT CASE WHEN length(geolocation_zip_code_prefix) < 5 THEN lpad(geolocation_zip_code_prefix, 5, '0') ELSE geolocation_zip_code_prefix END AS zip_code_prefix, * FROM geolocation
), places AS (
  SELECT zip_code_prefix, count(*) AS observations,
    median(CASE WHEN regexp_full_match(geolocation_lat, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(geolocation_lat AS DOUBLE) END) AS latitude,
    median(CASE WHEN regexp_full_match(geolocation_lng, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(geolocation_lng AS DOUBLE) END) AS longitude,
    count(DISTINCT geolocation_city) AS city_spellings
  FROM g GROUP BY zip_code_prefix
), cities AS (
  SELECT zip_code_prefix, strip_accents(lower(trim(geolocation_city))) AS city, count(*) AS n FROM g GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY n DESC, city) = 1
), states AS (
  SELECT zip_code_prefix, geolocation_state AS state, count(*) AS n FROM g GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY n DESC, state) = 1
)
SELECT zip_code_prefix, observations, latitude, longitude, city, city_spellings, state
FROM places JOIN cities USING (zip_code_prefix) JOIN states USING (zip_code_prefix)
