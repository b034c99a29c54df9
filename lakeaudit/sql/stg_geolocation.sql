-- Zip geography with strict double coordinates; identical rows kept. A value that does not convert fails the query.
SELECT
  geolocation_zip_code_prefix AS geolocation_zip_code_prefix,
  CASE WHEN geolocation_lat IS NULL THEN NULL WHEN regexp_full_match(geolocation_lat, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(geolocation_lat AS DOUBLE) ELSE error('cannot cast geolocation.geolocation_lat to double: ' || geolocation_lat) END AS geolocation_lat,
  CASE WHEN geolocation_lng IS NULL THEN NULL WHEN regexp_full_match(geolocation_lng, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(geolocation_lng AS DOUBLE) ELSE error('cannot cast geolocation.geolocation_lng to double: ' || geolocation_lng) END AS geolocation_lng,
  geolocation_city AS geolocation_city,
  geolocation_state AS geolocation_state
FROM geolocation
