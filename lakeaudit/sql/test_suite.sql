-- The 44 staging data tests: failures, and pass, fail or error (a read column whose strict cast fails).
SELECT model, test_type, column_names, failures,
  CASE WHEN failures IS NULL THEN 'error' WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
SELECT 'stg_customers' AS model, 'not_null' AS test_type, 'customer_id' AS column_names, (CASE WHEN (SELECT count(*) FROM customers WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM customers WHERE customer_id IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'not_null' AS test_type, 'order_id' AS column_names, (CASE WHEN (SELECT count(*) FROM shop_orders WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM shop_orders WHERE order_id IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'not_null' AS test_type, 'customer_id' AS column_names, (CASE WHEN (SELECT count(*) FROM shop_orders WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM shop_orders WHERE customer_id IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'not_null' AS test_type, 'order_status' AS column_names, (CASE WHEN (SELECT count(*) FROM shop_orders WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM shop_orders WHERE order_status IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'not_null' AS test_type, 'order_id' AS column_names, (CASE WHEN (SELECT count(*) FROM order_items WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM order_items WHERE order_id IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'not_null' AS test_type, 'order_item_id' AS column_names, (CASE WHEN (SELECT count(*) FROM order_items WHERE (order_item_id IS NOT NULL AND (CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(order_item_id AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) > 0 THEN NULL ELSE (SELECT count(*) FROM order_items WHERE order_item_id IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'not_null' AS test_type, 'product_id' AS column_names, (CASE WHEN (SELECT count(*) FROM order_items WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM order_items WHERE product_id IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'not_null' AS test_type, 'seller_id' AS column_names, (CASE WHEN (SELECT count(*) FROM order_items WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM order_items WHERE seller_id IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_payments' AS model, 'not_null' AS test_type, 'order_id' AS column_names, (CASE WHEN (SELECT count(*) FROM order_payments WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM order_payments WHERE order_id IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_payments' AS model, 'not_null' AS test_type, 'payment_sequential' AS column_names, (CASE WHEN (SELECT count(*) FROM order_payments WHERE (payment_sequential IS NOT NULL AND (CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_sequential AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) > 0 THEN NULL ELSE (SELECT count(*) FROM order_payments WHERE payment_sequential IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_payments' AS model, 'not_null' AS test_type, 'payment_type' AS column_names, (CASE WHEN (SELECT count(*) FROM order_payments WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM order_payments WHERE payment_type IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_payments' AS model, 'not_null' AS test_type, 'payment_installments' AS column_names, (CASE WHEN (SELECT count(*) FROM order_payments WHERE (payment_installments IS NOT NULL AND (CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_installments AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) > 0 THEN NULL ELSE (SELECT count(*) FROM order_payments WHERE payment_installments IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_payments' AS model, 'not_null' AS test_type, 'payment_value' AS column_names, (CASE WHEN (SELECT count(*) FROM order_payments WHERE (payment_value IS NOT NULL AND (CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(payment_value AS DECIMAL(18,2)) END) IS NULL)) > 0 THEN NULL ELSE (SELECT count(*) FROM order_payments WHERE payment_value IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_reviews' AS model, 'not_null' AS test_type, 'review_id' AS column_names, (CASE WHEN (SELECT count(*) FROM order_reviews WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM order_reviews WHERE review_id IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_reviews' AS model, 'not_null' AS test_type, 'order_id' AS column_names, (CASE WHEN (SELECT count(*) FROM order_reviews WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM order_reviews WHERE order_id IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_reviews' AS model, 'not_null' AS test_type, 'review_score' AS column_names, (CASE WHEN (SELECT count(*) FROM order_reviews WHERE (review_score IS NOT NULL AND (CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) > 0 THEN NULL ELSE (SELECT count(*) FROM order_reviews WHERE review_score IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_reviews' AS model, 'not_null' AS test_type, 'review_request_date' AS column_names, (CASE WHEN (SELECT count(*) FROM order_reviews WHERE (review_creation_date IS NOT NULL AND CAST((CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(review_creation_date AS TIMESTAMP) END) AS DATE) IS NULL)) > 0 THEN NULL ELSE (SELECT count(*) FROM order_reviews WHERE review_creation_date IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_reviews' AS model, 'not_null' AS test_type, 'review_answered_at' AS column_names, (CASE WHEN (SELECT count(*) FROM order_reviews WHERE (review_answer_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(review_answer_timestamp AS TIMESTAMP) END) IS NULL)) > 0 THEN NULL ELSE (SELECT count(*) FROM order_reviews WHERE review_answer_timestamp IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_products' AS model, 'not_null' AS test_type, 'product_id' AS column_names, (CASE WHEN (SELECT count(*) FROM products WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM products WHERE product_id IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_sellers' AS model, 'not_null' AS test_type, 'seller_id' AS column_names, (CASE WHEN (SELECT count(*) FROM sellers WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM sellers WHERE seller_id IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_product_category_name_translation' AS model, 'not_null' AS test_type, 'product_category_name' AS column_names, (CASE WHEN (SELECT count(*) FROM product_category_name_translation WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM product_category_name_translation WHERE product_category_name IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_product_category_name_translation' AS model, 'not_null' AS test_type, 'product_category_name_english' AS column_names, (CASE WHEN (SELECT count(*) FROM product_category_name_translation WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM product_category_name_translation WHERE product_category_name_english IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_geolocation' AS model, 'not_null' AS test_type, 'geolocation_zip_code_prefix' AS column_names, (CASE WHEN (SELECT count(*) FROM geolocation WHERE false) > 0 THEN NULL ELSE (SELECT count(*) FROM geolocation WHERE geolocation_zip_code_prefix IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_geolocation' AS model, 'not_null' AS test_type, 'geolocation_lat' AS column_names, (CASE WHEN (SELECT count(*) FROM geolocation WHERE (geolocation_lat IS NOT NULL AND (CASE WHEN regexp_full_match(geolocation_lat, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(geolocation_lat AS DOUBLE) END) IS NULL)) > 0 THEN NULL ELSE (SELECT count(*) FROM geolocation WHERE geolocation_lat IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_geolocation' AS model, 'not_null' AS test_type, 'geolocation_lng' AS column_names, (CASE WHEN (SELECT count(*) FROM geolocation WHERE (geolocation_lng IS NOT NULL AND (CASE WHEN regexp_full_match(geolocation_lng, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(geolocation_lng AS DOUBLE) END) IS NULL)) > 0 THEN NULL ELSE (SELECT count(*) FROM geolocation WHERE geolocation_lng IS NULL) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_customers' AS model, 'unique' AS test_type, 'customer_id' AS column_names, (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'unique' AS test_type, 'order_id' AS column_names, (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'stg_products' AS model, 'unique' AS test_type, 'product_id' AS column_names, (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'stg_sellers' AS model, 'unique' AS test_type, 'seller_id' AS column_names, (SELECT count(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'stg_product_category_name_translation' AS model, 'unique' AS test_type, 'product_category_name' AS column_names, (SELECT count(*) FROM (SELECT product_category_name FROM product_category_name_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'relationships' AS test_type, 'customer_id' AS column_names, (SELECT count(*) FROM shop_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id))::BIGINT AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'relationships' AS test_type, 'order_id' AS column_names, (SELECT count(*) FROM order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id))::BIGINT AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'relationships' AS test_type, 'product_id' AS column_names, (SELECT count(*) FROM order_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id))::BIGINT AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'relationships' AS test_type, 'seller_id' AS column_names, (SELECT count(*) FROM order_items c WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id))::BIGINT AS failures
UNION ALL
SELECT 'stg_order_payments' AS model, 'relationships' AS test_type, 'order_id' AS column_names, (SELECT count(*) FROM order_payments c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id))::BIGINT AS failures
UNION ALL
SELECT 'stg_order_reviews' AS model, 'relationships' AS test_type, 'order_id' AS column_names, (SELECT count(*) FROM order_reviews c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id))::BIGINT AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'accepted_values' AS test_type, 'order_status' AS column_names, (CASE WHEN (SELECT count(*) FROM shop_orders WHERE false) > 0 THEN NULL ELSE (SELECT count(DISTINCT order_status) FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('approved', 'canceled', 'created', 'delivered', 'invoiced', 'processing', 'shipped', 'unavailable')) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_payments' AS model, 'accepted_values' AS test_type, 'payment_type' AS column_names, (CASE WHEN (SELECT count(*) FROM order_payments WHERE false) > 0 THEN NULL ELSE (SELECT count(DISTINCT payment_type) FROM order_payments WHERE payment_type IS NOT NULL AND payment_type NOT IN ('boleto', 'credit_card', 'debit_card', 'not_defined', 'voucher')) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_reviews' AS model, 'accepted_values' AS test_type, 'review_score' AS column_names, (CASE WHEN (SELECT count(*) FROM order_reviews WHERE (review_score IS NOT NULL AND (CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) > 0 THEN NULL ELSE (SELECT count(DISTINCT (CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) END)) FROM order_reviews WHERE (CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) END) NOT IN (1, 2, 3, 4, 5)) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'unique_grain' AS test_type, 'order_id,order_item_id' AS column_names, (CASE WHEN (SELECT count(*) FROM order_items WHERE false OR (order_item_id IS NOT NULL AND (CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(order_item_id AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) > 0 THEN NULL ELSE (SELECT count(*) FROM (SELECT 1 FROM order_items GROUP BY order_id, (CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(order_item_id AS DECIMAL(38,0)) AS INTEGER) END) HAVING count(*) > 1)) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_payments' AS model, 'unique_grain' AS test_type, 'order_id,payment_sequential' AS column_names, (CASE WHEN (SELECT count(*) FROM order_payments WHERE false OR (payment_sequential IS NOT NULL AND (CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_sequential AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) > 0 THEN NULL ELSE (SELECT count(*) FROM (SELECT 1 FROM order_payments GROUP BY order_id, (CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_sequential AS DECIMAL(38,0)) AS INTEGER) END) HAVING count(*) > 1)) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_reviews' AS model, 'unique_grain' AS test_type, 'review_id,order_id' AS column_names, (CASE WHEN (SELECT count(*) FROM order_reviews WHERE false OR false) > 0 THEN NULL ELSE (SELECT count(*) FROM (SELECT 1 FROM order_reviews GROUP BY review_id, order_id HAVING count(*) > 1)) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'non_negative' AS test_type, 'price,freight_value' AS column_names, (CASE WHEN (SELECT count(*) FROM order_items WHERE (price IS NOT NULL AND (CASE WHEN regexp_full_match(price, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(price AS DECIMAL(18,2)) END) IS NULL) OR (freight_value IS NOT NULL AND (CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(freight_value AS DECIMAL(18,2)) END) IS NULL)) > 0 THEN NULL ELSE (SELECT count(*) FROM order_items WHERE coalesce((CASE WHEN regexp_full_match(price, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(price AS DECIMAL(18,2)) END) < 0, false) OR coalesce((CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(freight_value AS DECIMAL(18,2)) END) < 0, false)) END)::BIGINT AS failures
UNION ALL
SELECT 'stg_order_payments' AS model, 'non_negative' AS test_type, 'payment_installments,payment_value' AS column_names, (CASE WHEN (SELECT count(*) FROM order_payments WHERE (payment_installments IS NOT NULL AND (CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_installments AS DECIMAL(38,0)) AS INTEGER) END) IS NULL) OR (payment_value IS NOT NULL AND (CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(payment_value AS DECIMAL(18,2)) END) IS NULL)) > 0 THEN NULL ELSE (SELECT count(*) FROM order_payments WHERE coalesce((CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_installments AS DECIMAL(38,0)) AS INTEGER) END) < 0, false) OR coalesce((CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(payment_value AS DECIMAL(18,2)) END) < 0, false)) END)::BIGINT AS failures
)
