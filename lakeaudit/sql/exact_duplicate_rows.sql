-- Rows, distinct rows (all columns, NULLs equal) and surplus rows per raw table.
WITH r AS (
  SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_row_count
  UNION ALL SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_row_count
  UNION ALL SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_row_count
  UNION ALL SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS distinct_row_count
  UNION ALL SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS distinct_row_count
  UNION ALL SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_row_count
  UNION ALL SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_row_count
  UNION ALL SELECT 'product_category_name_translation' AS table_name, (SELECT count(*) FROM product_category_name_translation) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_category_name_translation)) AS distinct_row_count
  UNION ALL SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS distinct_row_count
  UNION ALL SELECT 'marketing_qualified_leads' AS table_name, (SELECT count(*) FROM marketing_qualified_leads) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM marketing_qualified_leads)) AS distinct_row_count
  UNION ALL SELECT 'closed_deals' AS table_name, (SELECT count(*) FROM closed_deals) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM closed_deals)) AS distinct_row_count
)
SELECT table_name, row_count::BIGINT AS row_count, distinct_row_count::BIGINT AS distinct_row_count, (row_count - distinct_row_count)::BIGINT AS surplus_rows FROM r
