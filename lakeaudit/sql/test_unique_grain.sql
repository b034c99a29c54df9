-- Composite staged keys on more than one row (NULLs group together); one NULL row when a key's strict cast fails.
SELECT 'stg_order_items' AS model, CAST(order_id AS VARCHAR) AS key_1, CAST((CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(order_item_id AS DECIMAL(38,0)) AS INTEGER) END) AS VARCHAR) AS key_2, count(*)::BIGINT AS n FROM order_items WHERE NOT EXISTS (SELECT 1 FROM order_items WHERE false OR (order_item_id IS NOT NULL AND (CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(order_item_id AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) GROUP BY order_id, (CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(order_item_id AS DECIMAL(38,0)) AS INTEGER) END) HAVING count(*) > 1
UNION ALL SELECT 'stg_order_items', NULL, NULL, NULL WHERE EXISTS (SELECT 1 FROM order_items WHERE false OR (order_item_id IS NOT NULL AND (CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(order_item_id AS DECIMAL(38,0)) AS INTEGER) END) IS NULL))
UNION ALL
SELECT 'stg_order_payments' AS model, CAST(order_id AS VARCHAR) AS key_1, CAST((CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_sequential AS DECIMAL(38,0)) AS INTEGER) END) AS VARCHAR) AS key_2, count(*)::BIGINT AS n FROM order_payments WHERE NOT EXISTS (SELECT 1 FROM order_payments WHERE false OR (payment_sequential IS NOT NULL AND (CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_sequential AS DECIMAL(38,0)) AS INTEGER) END) IS NULL)) GROUP BY order_id, (CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_sequential AS DECIMAL(38,0)) AS INTEGER) END) HAVING count(*) > 1
UNION ALL SELECT 'stg_order_payments', NULL, NULL, NULL WHERE EXISTS (SELECT 1 FROM order_payments WHERE false OR (payment_sequential IS NOT NULL AND (CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_sequential AS DECIMAL(38,0)) AS INTEGER) END) IS NULL))
UNION ALL
SELECT 'stg_order_reviews' AS model, CAST(review_id AS VARCHAR) AS key_1, CAST(order_id AS VARCHAR) AS key_2, count(*)::BIGINT AS n FROM order_reviews WHERE NOT EXISTS (SELECT 1 FROM order_reviews WHERE false OR false) GROUP BY review_id, order_id HAVING count(*) > 1
UNION ALL SELECT 'stg_order_reviews', NULL, NULL, NULL WHERE EXISTS (SELECT 1 FROM order_reviews WHERE false OR false)
