-- Key groups of two or more rows per declared key (NULLs grouped together).
SELECT 'customers_customer_id_unique' AS check_name, [customer_id] AS key_values, count(*)::BIGINT AS rows FROM customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'shop_orders_order_id_unique', [order_id], count(*) FROM shop_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'products_product_id_unique', [product_id], count(*) FROM products GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'sellers_seller_id_unique', [seller_id], count(*) FROM sellers GROUP BY seller_id HAVING count(*) > 1
UNION ALL SELECT 'marketing_qualified_leads_mql_id_unique', [mql_id], count(*) FROM marketing_qualified_leads GROUP BY mql_id HAVING count(*) > 1
UNION ALL SELECT 'closed_deals_mql_id_unique', [mql_id], count(*) FROM closed_deals GROUP BY mql_id HAVING count(*) > 1
UNION ALL SELECT 'order_items_order_id_and_order_item_id_unique', [order_id, order_item_id], count(*) FROM order_items GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL SELECT 'order_payments_order_id_and_payment_sequential_unique', [order_id, payment_sequential], count(*) FROM order_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1
UNION ALL SELECT 'product_category_name_translation_product_category_name_unique', [product_category_name], count(*) FROM product_category_name_translation GROUP BY product_category_name HAVING count(*) > 1
