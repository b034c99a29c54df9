-- Surplus rows of repeated key groups (untrimmed text, NULLs grouped together), per declared key.
WITH g AS (
  SELECT 'customers_customer_id_unique' AS check_name, count(*) AS n FROM customers GROUP BY customer_id
  UNION ALL SELECT 'shop_orders_order_id_unique', count(*) FROM shop_orders GROUP BY order_id
  UNION ALL SELECT 'products_product_id_unique', count(*) FROM products GROUP BY product_id
  UNION ALL SELECT 'sellers_seller_id_unique', count(*) FROM sellers GROUP BY seller_id
  UNION ALL SELECT 'marketing_qualified_leads_mql_id_unique', count(*) FROM marketing_qualified_leads GROUP BY mql_id
  UNION ALL SELECT 'closed_deals_mql_id_unique', count(*) FROM closed_deals GROUP BY mql_id
  UNION ALL SELECT 'order_items_order_id_and_order_item_id_unique', count(*) FROM order_items GROUP BY order_id, order_item_id
  UNION ALL SELECT 'order_payments_order_id_and_payment_sequential_unique', count(*) FROM order_payments GROUP BY order_id, payment_sequential
  UNION ALL SELECT 'product_category_name_translation_product_category_name_unique', count(*) FROM product_category_name_translation GROUP BY product_category_name
)
SELECT check_name, sum(n - 1)::BIGINT AS affected_rows, sum(n)::BIGINT AS total_rows FROM g GROUP BY check_name
