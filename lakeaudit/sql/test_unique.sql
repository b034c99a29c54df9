-- Staged values occurring on more than one row, per unique column; NULLs ignored.
SELECT 'stg_customers' AS model, 'customer_id' AS column_name, customer_id AS value, count(*)::BIGINT AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_orders' AS model, 'order_id' AS column_name, order_id AS value, count(*)::BIGINT AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_products' AS model, 'product_id' AS column_name, product_id AS value, count(*)::BIGINT AS n FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_sellers' AS model, 'seller_id' AS column_name, seller_id AS value, count(*)::BIGINT AS n FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_product_category_name_translation' AS model, 'product_category_name' AS column_name, product_category_name AS value, count(*)::BIGINT AS n FROM product_category_name_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1
