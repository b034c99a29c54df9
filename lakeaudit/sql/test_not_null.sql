-- Staged rows with a NULL in each not-null column; NULL failures when the column's strict cast fails on some row.
SELECT 'stg_customers' AS model, 'customer_id' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE customer_id IS NULL) END::BIGINT AS failures FROM customers
UNION ALL
SELECT 'stg_orders' AS model, 'order_id' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE order_id IS NULL) END::BIGINT AS failures FROM shop_orders
UNION ALL
SELECT 'stg_orders' AS model, 'customer_id' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE customer_id IS NULL) END::BIGINT AS failures FROM shop_orders
UNION ALL
SELECT 'stg_orders' AS model, 'order_status' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE order_status IS NULL) END::BIGINT AS failures FROM shop_orders
UNION ALL
SELECT 'stg_order_items' AS model, 'order_id' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE order_id IS NULL) END::BIGINT AS failures FROM order_items
UNION ALL
SELECT 'stg_order_items' AS model, 'order_item_id' AS column_name, CASE WHEN count(*) FILTER (WHERE (order_item_id IS NOT NULL AND (CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(order_item_id AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) > 0 THEN NULL ELSE count(*) FILTER (WHERE order_item_id IS NULL) END::BIGINT AS failures FROM order_items
UNION ALL
SELECT 'stg_order_items' AS model, 'product_id' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE product_id IS NULL) END::BIGINT AS failures FROM order_items
UNION ALL
SELECT 'stg_order_items' AS model, 'seller_id' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE seller_id IS NULL) END::BIGINT AS failures FROM order_items
UNION ALL
SELECT 'stg_order_payments' AS model, 'order_id' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE order_id IS NULL) END::BIGINT AS failures FROM order_payments
UNION ALL
SELECT 'stg_order_payments' AS model, 'payment_sequential' AS column_name, CASE WHEN count(*) FILTER (WHERE (payment_sequential IS NOT NULL AND (CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_sequential AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) > 0 THEN NULL ELSE count(*) FILTER (WHERE payment_sequential IS NULL) END::BIGINT AS failures FROM order_payments
UNION ALL
SELECT 'stg_order_payments' AS model, 'payment_type' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE payment_type IS NULL) END::BIGINT AS failures FROM order_payments
UNION ALL
SELECT 'stg_order_payments' AS model, 'payment_installments' AS column_name, CASE WHEN count(*) FILTER (WHERE (payment_installments IS NOT NULL AND (CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_installments AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) > 0 THEN NULL ELSE count(*) FILTER (WHERE payment_installments IS NULL) END::BIGINT AS failures FROM order_payments
UNION ALL
SELECT 'stg_order_payments' AS model, 'payment_value' AS column_name, CASE WHEN count(*) FILTER (WHERE (payment_value IS NOT NULL AND (CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(payment_value AS DECIMAL(18,2)) END) IS NULL)) > 0 THEN NULL ELSE count(*) FILTER (WHERE payment_value IS NULL) END::BIGINT AS failures FROM order_payments
UNION ALL
SELECT 'stg_order_reviews' AS model, 'review_id' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE review_id IS NULL) END::BIGINT AS failures FROM order_reviews
UNION ALL
SELECT 'stg_order_reviews' AS model, 'order_id' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE order_id IS NULL) END::BIGINT AS failures FROM order_reviews
UNION ALL
SELECT 'stg_order_reviews' AS model, 'review_score' AS column_name, CASE WHEN count(*) FILTER (WHERE (review_score IS NOT NULL AND (CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) > 0 THEN NULL ELSE count(*) FILTER (WHERE review_score IS NULL) END::BIGINT AS failures FROM order_reviews
UNION ALL
SELECT 'stg_order_reviews' AS model, 'review_request_date' AS column_name, CASE WHEN count(*) FILTER (WHERE (review_creation_date IS NOT NULL AND CAST((CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(review_creation_date AS TIMESTAMP) END) AS DATE) IS NULL)) > 0 THEN NULL ELSE count(*) FILTER (WHERE review_creation_date IS NULL) END::BIGINT AS failures FROM order_reviews
UNION ALL
SELECT 'stg_order_reviews' AS model, 'review_answered_at' AS column_name, CASE WHEN count(*) FILTER (WHERE (review_answer_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(review_answer_timestamp AS TIMESTAMP) END) IS NULL)) > 0 THEN NULL ELSE count(*) FILTER (WHERE review_answer_timestamp IS NULL) END::BIGINT AS failures FROM order_reviews
UNION ALL
SELECT 'stg_products' AS model, 'product_id' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE product_id IS NULL) END::BIGINT AS failures FROM products
UNION ALL
SELECT 'stg_sellers' AS model, 'seller_id' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE seller_id IS NULL) END::BIGINT AS failures FROM sellers
UNION ALL
SELECT 'stg_product_category_name_translation' AS model, 'product_category_name' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE product_category_name IS NULL) END::BIGINT AS failures FROM product_category_name_translation
UNION ALL
SELECT 'stg_product_category_name_translation' AS model, 'product_category_name_english' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE product_category_name_english IS NULL) END::BIGINT AS failures FROM product_category_name_translation
UNION ALL
SELECT 'stg_geolocation' AS model, 'geolocation_zip_code_prefix' AS column_name, CASE WHEN count(*) FILTER (WHERE false) > 0 THEN NULL ELSE count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) END::BIGINT AS failures FROM geolocation
UNION ALL
SELECT 'stg_geolocation' AS model, 'geolocation_lat' AS column_name, CASE WHEN count(*) FILTER (WHERE (geolocation_lat IS NOT NULL AND (CASE WHEN regexp_full_match(geolocation_lat, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(geolocation_lat AS DOUBLE) END) IS NULL)) > 0 THEN NULL ELSE count(*) FILTER (WHERE geolocation_lat IS NULL) END::BIGINT AS failures FROM geolocation
UNION ALL
SELECT 'stg_geolocation' AS model, 'geolocation_lng' AS column_name, CASE WHEN count(*) FILTER (WHERE (geolocation_lng IS NOT NULL AND (CASE WHEN regexp_full_match(geolocation_lng, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(geolocation_lng AS DOUBLE) END) IS NULL)) > 0 THEN NULL ELSE count(*) FILTER (WHERE geolocation_lng IS NULL) END::BIGINT AS failures FROM geolocation
