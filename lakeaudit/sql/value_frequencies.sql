-- Ten commonest non-NULL values of columns with at most 50 distinct values; rate over all rows.
WITH cells AS (
  SELECT 'shop_orders' AS table_name, column_name, value FROM (UNPIVOT shop_orders ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'customers' AS table_name, column_name, value FROM (UNPIVOT customers ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'order_items' AS table_name, column_name, value FROM (UNPIVOT order_items ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'order_payments' AS table_name, column_name, value FROM (UNPIVOT order_payments ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'order_reviews' AS table_name, column_name, value FROM (UNPIVOT order_reviews ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'products' AS table_name, column_name, value FROM (UNPIVOT products ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'sellers' AS table_name, column_name, value FROM (UNPIVOT sellers ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'product_category_name_translation' AS table_name, column_name, value FROM (UNPIVOT product_category_name_translation ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'geolocation' AS table_name, column_name, value FROM (UNPIVOT geolocation ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'marketing_qualified_leads' AS table_name, column_name, value FROM (UNPIVOT marketing_qualified_leads ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL SELECT 'closed_deals' AS table_name, column_name, value FROM (UNPIVOT closed_deals ON COLUMNS(*) INTO NAME column_name VALUE value)
), r AS (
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
), v AS (
  SELECT table_name, column_name, value, count(*) AS value_count FROM cells GROUP BY ALL
), q AS (
  SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS nd,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY value_count DESC, value COLLATE "C") AS rk FROM v
)
SELECT q.table_name, q.column_name, q.value, q.value_count::BIGINT AS value_count, q.value_count / r.row_count AS value_rate
FROM q JOIN r USING (table_name) WHERE nd <= 50 AND rk <= 10
