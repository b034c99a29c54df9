-- Each distinct untrimmed populated raw value that fails its proposed type, with its rows.
SELECT table_name, column_name, target_type, value, count(*)::BIGINT AS value_count FROM (
SELECT 'closed_deals' AS table_name, 'won_date' AS column_name, 'TIMESTAMP' AS target_type, won_date AS value FROM closed_deals WHERE nullif(trim(won_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(won_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(nullif(trim(won_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'closed_deals' AS table_name, 'has_company' AS column_name, 'BOOLEAN' AS target_type, has_company AS value FROM closed_deals WHERE nullif(trim(has_company, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN lower(nullif(trim(has_company, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '')) IN ('true', 'false') THEN lower(nullif(trim(has_company, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '')) = 'true' END) IS NULL
UNION ALL
SELECT 'closed_deals' AS table_name, 'has_gtin' AS column_name, 'BOOLEAN' AS target_type, has_gtin AS value FROM closed_deals WHERE nullif(trim(has_gtin, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN lower(nullif(trim(has_gtin, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '')) IN ('true', 'false') THEN lower(nullif(trim(has_gtin, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '')) = 'true' END) IS NULL
UNION ALL
SELECT 'closed_deals' AS table_name, 'declared_product_catalog_size' AS column_name, 'INTEGER' AS target_type, declared_product_catalog_size AS value FROM closed_deals WHERE nullif(trim(declared_product_catalog_size, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(declared_product_catalog_size, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(nullif(trim(declared_product_catalog_size, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DECIMAL(38,0)) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'closed_deals' AS table_name, 'declared_monthly_revenue' AS column_name, 'DECIMAL(18,2)' AS target_type, declared_monthly_revenue AS value FROM closed_deals WHERE nullif(trim(declared_monthly_revenue, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(declared_monthly_revenue, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(nullif(trim(declared_monthly_revenue, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DECIMAL(18,2)) END) IS NULL
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, 'DOUBLE' AS target_type, geolocation_lat AS value FROM geolocation WHERE nullif(trim(geolocation_lat, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(geolocation_lat, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(nullif(trim(geolocation_lat, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DOUBLE) END) IS NULL
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, 'DOUBLE' AS target_type, geolocation_lng AS value FROM geolocation WHERE nullif(trim(geolocation_lng, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(geolocation_lng, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(nullif(trim(geolocation_lng, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DOUBLE) END) IS NULL
UNION ALL
SELECT 'marketing_qualified_leads' AS table_name, 'first_contact_date' AS column_name, 'DATE' AS target_type, first_contact_date AS value FROM marketing_qualified_leads WHERE nullif(trim(first_contact_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(first_contact_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(nullif(trim(first_contact_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DATE) END) IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'INTEGER' AS target_type, order_item_id AS value FROM order_items WHERE nullif(trim(order_item_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(order_item_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(nullif(trim(order_item_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DECIMAL(38,0)) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 'TIMESTAMP' AS target_type, shipping_limit_date AS value FROM order_items WHERE nullif(trim(shipping_limit_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(shipping_limit_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(nullif(trim(shipping_limit_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, 'DECIMAL(18,2)' AS target_type, price AS value FROM order_items WHERE nullif(trim(price, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(price, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(nullif(trim(price, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DECIMAL(18,2)) END) IS NULL
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'DECIMAL(18,2)' AS target_type, freight_value AS value FROM order_items WHERE nullif(trim(freight_value, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(freight_value, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(nullif(trim(freight_value, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DECIMAL(18,2)) END) IS NULL
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, 'INTEGER' AS target_type, payment_sequential AS value FROM order_payments WHERE nullif(trim(payment_sequential, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(payment_sequential, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(nullif(trim(payment_sequential, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DECIMAL(38,0)) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, 'INTEGER' AS target_type, payment_installments AS value FROM order_payments WHERE nullif(trim(payment_installments, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(payment_installments, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(nullif(trim(payment_installments, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DECIMAL(38,0)) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 'DECIMAL(18,2)' AS target_type, payment_value AS value FROM order_payments WHERE nullif(trim(payment_value, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(payment_value, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(nullif(trim(payment_value, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DECIMAL(18,2)) END) IS NULL
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, 'INTEGER' AS target_type, review_score AS value FROM order_reviews WHERE nullif(trim(review_score, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(review_score, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(nullif(trim(review_score, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DECIMAL(38,0)) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, 'TIMESTAMP' AS target_type, review_creation_date AS value FROM order_reviews WHERE nullif(trim(review_creation_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(review_creation_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(nullif(trim(review_creation_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, 'TIMESTAMP' AS target_type, review_answer_timestamp AS value FROM order_reviews WHERE nullif(trim(review_answer_timestamp, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(review_answer_timestamp, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(nullif(trim(review_answer_timestamp, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 'TIMESTAMP' AS target_type, order_purchase_timestamp AS value FROM shop_orders WHERE nullif(trim(order_purchase_timestamp, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(order_purchase_timestamp, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(nullif(trim(order_purchase_timestamp, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, 'TIMESTAMP' AS target_type, order_approved_at AS value FROM shop_orders WHERE nullif(trim(order_approved_at, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(order_approved_at, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(nullif(trim(order_approved_at, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 'TIMESTAMP' AS target_type, order_delivered_carrier_date AS value FROM shop_orders WHERE nullif(trim(order_delivered_carrier_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(order_delivered_carrier_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(nullif(trim(order_delivered_carrier_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 'TIMESTAMP' AS target_type, order_delivered_customer_date AS value FROM shop_orders WHERE nullif(trim(order_delivered_customer_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(order_delivered_customer_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(nullif(trim(order_delivered_customer_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 'TIMESTAMP' AS target_type, order_estimated_delivery_date AS value FROM shop_orders WHERE nullif(trim(order_estimated_delivery_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(order_estimated_delivery_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(nullif(trim(order_estimated_delivery_date, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, 'INTEGER' AS target_type, product_name_lenght AS value FROM products WHERE nullif(trim(product_name_lenght, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(product_name_lenght, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(nullif(trim(product_name_lenght, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DECIMAL(38,0)) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, 'INTEGER' AS target_type, product_description_lenght AS value FROM products WHERE nullif(trim(product_description_lenght, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(product_description_lenght, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(nullif(trim(product_description_lenght, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DECIMAL(38,0)) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 'INTEGER' AS target_type, product_photos_qty AS value FROM products WHERE nullif(trim(product_photos_qty, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(product_photos_qty, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(nullif(trim(product_photos_qty, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DECIMAL(38,0)) AS INTEGER) END) IS NULL
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 'DOUBLE' AS target_type, product_weight_g AS value FROM products WHERE nullif(trim(product_weight_g, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(product_weight_g, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(nullif(trim(product_weight_g, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DOUBLE) END) IS NULL
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 'DOUBLE' AS target_type, product_length_cm AS value FROM products WHERE nullif(trim(product_length_cm, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(product_length_cm, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(nullif(trim(product_length_cm, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DOUBLE) END) IS NULL
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 'DOUBLE' AS target_type, product_height_cm AS value FROM products WHERE nullif(trim(product_height_cm, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(product_height_cm, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(nullif(trim(product_height_cm, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DOUBLE) END) IS NULL
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 'DOUBLE' AS target_type, product_width_cm AS value FROM products WHERE nullif(trim(product_width_cm, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') IS NOT NULL AND (CASE WHEN regexp_full_match(nullif(trim(product_width_cm, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), ''), '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(nullif(trim(product_width_cm, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') AS DOUBLE) END) IS NULL
) GROUP BY ALL
