-- Non-NULL staged child values with no equal parent value, with their rows.
SELECT 'stg_orders' AS model, 'customer_id' AS column_name, c.customer_id AS value, count(*)::BIGINT AS rows FROM shop_orders c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = c.customer_id) GROUP BY c.customer_id
UNION ALL
SELECT 'stg_order_items' AS model, 'order_id' AS column_name, c.order_id AS value, count(*)::BIGINT AS rows FROM order_items c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'stg_order_items' AS model, 'product_id' AS column_name, c.product_id AS value, count(*)::BIGINT AS rows FROM order_items c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) GROUP BY c.product_id
UNION ALL
SELECT 'stg_order_items' AS model, 'seller_id' AS column_name, c.seller_id AS value, count(*)::BIGINT AS rows FROM order_items c WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id) GROUP BY c.seller_id
UNION ALL
SELECT 'stg_order_payments' AS model, 'order_id' AS column_name, c.order_id AS value, count(*)::BIGINT AS rows FROM order_payments c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'stg_order_reviews' AS model, 'order_id' AS column_name, c.order_id AS value, count(*)::BIGINT AS rows FROM order_reviews c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
