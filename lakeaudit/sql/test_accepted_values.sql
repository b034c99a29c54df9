-- Staged values outside each accepted list, with their rows; one NULL row when the column's strict cast fails.
SELECT 'stg_orders' AS model, 'order_status' AS column_name, CAST(order_status AS VARCHAR) AS value, count(*)::BIGINT AS n FROM shop_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('approved', 'canceled', 'created', 'delivered', 'invoiced', 'processing', 'shipped', 'unavailable') AND NOT EXISTS (SELECT 1 FROM shop_orders WHERE false) GROUP BY order_status
UNION ALL SELECT 'stg_orders', 'order_status', NULL, NULL WHERE EXISTS (SELECT 1 FROM shop_orders WHERE false)
UNION ALL
SELECT 'stg_order_payments' AS model, 'payment_type' AS column_name, CAST(payment_type AS VARCHAR) AS value, count(*)::BIGINT AS n FROM order_payments WHERE payment_type IS NOT NULL AND payment_type NOT IN ('boleto', 'credit_card', 'debit_card', 'not_defined', 'voucher') AND NOT EXISTS (SELECT 1 FROM order_payments WHERE false) GROUP BY payment_type
UNION ALL SELECT 'stg_order_payments', 'payment_type', NULL, NULL WHERE EXISTS (SELECT 1 FROM order_payments WHERE false)
UNION ALL
SELECT 'stg_order_reviews' AS model, 'review_score' AS column_name, CAST((CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) END) AS VARCHAR) AS value, count(*)::BIGINT AS n FROM order_reviews WHERE (CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) END) NOT IN (1, 2, 3, 4, 5) AND NOT EXISTS (SELECT 1 FROM order_reviews WHERE (review_score IS NOT NULL AND (CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) GROUP BY (CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) END)
UNION ALL SELECT 'stg_order_reviews', 'review_score', NULL, NULL WHERE EXISTS (SELECT 1 FROM order_reviews WHERE (review_score IS NOT NULL AND (CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) END) IS NULL))
