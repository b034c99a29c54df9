-- Per raw column: rows, NULLs, blanks, exact distinct count, code-point text bounds and lengths.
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
), cols AS (
  SELECT table_name, column_name FROM information_schema.columns WHERE column_name NOT IN ('_source_file', '_loaded_at')
), s AS (
  SELECT table_name, column_name, count(*) AS non_null, count(*) FILTER (WHERE trim(value, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)) = '') AS empty_count,
    count(DISTINCT value) AS distinct_count, min(value COLLATE "C") AS minimum_value, max(value COLLATE "C") AS maximum_value,
    min(length(value)) AS minimum_length, max(length(value)) AS maximum_length
  FROM cells GROUP BY table_name, column_name
)
SELECT cols.table_name, cols.column_name, 'string' AS data_type, r.row_count::BIGINT AS row_count,
  (r.row_count - coalesce(s.non_null, 0))::BIGINT AS null_count, coalesce(s.empty_count, 0)::BIGINT AS empty_count,
  coalesce(s.distinct_count, 0)::BIGINT AS approximate_distinct_count, s.minimum_value, s.maximum_value,
  s.minimum_length::BIGINT AS minimum_length, s.maximum_length::BIGINT AS maximum_length
FROM cols JOIN r USING (table_name) LEFT JOIN s USING (table_name, column_name)
