-- Delivered shipments per pair of states.
WITH g AS (
  SELECT CASE WHEN length(geolocation_zip_code_prefix) < 5 THEN lpad(geolocation_zip_code_prefix, 5, '0') ELSE geolocation_zip_code_prefix END AS zip_code_prefix, * FROM geolocation
), places AS (
  SELECT zip_code_prefix, count(*) AS observations,
    median(CASE WHEN regexp_full_match(geolocation_lat, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(geolocation_lat AS DOUBLE) END) AS latitude,
    median(CASE WHEN regexp_full_match(geolocation_lng, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(geolocation_lng AS DOUBLE) END) AS longitude,
    count(DISTINCT geolocation_city) AS city_spellings
  FROM g GROUP BY zip_code_prefix
), o AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) = 1
), c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_id DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1
), s AS (
  SELECT * FROM sellers
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY seller_id DESC NULLS LAST, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST) = 1
), i AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY order_id DESC NULLS LAST, order_item_id DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1
), sold AS (
  SELECT order_id, seller_id, sum(CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(freight_value AS DECIMAL(18,2)) END) AS freight FROM i GROUP BY ALL
), sent AS (
  SELECT seller_state, customer_state, freight,
    epoch(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_delivered_customer_date AS TIMESTAMP) END - CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END) / 86400 AS days,
    coalesce(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_delivered_customer_date AS TIMESTAMP) END::DATE > CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_estimated_delivery_date AS TIMESTAMP) END::DATE, false) AS late,
    asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)) * 2 * 6371 AS km
  FROM sold JOIN o USING (order_id) JOIN c USING (customer_id) JOIN s USING (seller_id)
  LEFT JOIN places a ON a.zip_code_prefix = lpad(seller_zip_code_prefix, 5, '0')
  LEFT JOIN places b ON b.zip_code_prefix = lpad(customer_zip_code_prefix, 5, '0')
)
SELECT seller_state, customer_state, count(*) AS shipments, avg(km) AS distance_km, median(days) AS median_days,
  avg(late::INT) AS late_rate, coalesce(sum(freight), 0)::DECIMAL(38,2) AS freight_total
FROM sent WHERE days IS NOT NULL GROUP BY seller_state, customer_state
