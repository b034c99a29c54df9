-- Rows and columns of every raw table.
WITH r AS (
  SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
  UNION ALL SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
  UNION ALL SELECT 'order_items' AS table_name, count(*) AS row_count FROM order_items
  UNION ALL SELECT 'order_payments' AS table_name, count(*) AS row_count FROM order_payments
  UNION ALL SELECT 'order_reviews' AS table_name, count(*) AS row_count FROM order_reviews
  UNION ALL SELECT 'products' AS table_name, count(*) AS row_count FROM products
  UNION ALL SELECT 'sellers' AS table_name, count(*) AS row_count FROM sellers
  UNION ALL SELECT 'product_category_name_translation' AS table_name, count(*) AS row_count FROM product_category_name_translation
  UNION ALL SELECT 'geolocation' AS table_name, count(*) AS row_count FROM geolocation
  UNION ALL SELECT 'marketing_qualified_leads' AS table_name, count(*) AS row_count FROM marketing_qualified_leads
  UNION ALL SELECT 'closed_deals' AS table_name, count(*) AS row_count FROM closed_deals
), c AS (SELECT table_name, count(*) AS column_count FROM information_schema.columns WHERE column_name NOT IN ('_source_file', '_loaded_at') GROUP BY table_name)
SELECT r.table_name, r.row_count::BIGINT AS row_count, c.column_count::INTEGER AS column_count FROM r JOIN c USING (table_name)
