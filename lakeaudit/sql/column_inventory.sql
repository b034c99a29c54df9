-- Source columns of every raw table in order, without the lineage columns.
SELECT table_name, column_name,
  row_number() OVER (PARTITION BY table_name ORDER BY ordinal_position)::INTEGER AS ordinal,
  'string' AS data_type
FROM information_schema.columns
WHERE table_name IN ('shop_orders', 'customers', 'order_items', 'order_payments', 'order_reviews', 'products', 'sellers', 'product_category_name_translation', 'geolocation', 'marketing_qualified_leads', 'closed_deals') AND column_name NOT IN ('_source_file', '_loaded_at')
