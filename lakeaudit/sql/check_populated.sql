-- Rows whose key columns are NULL or blank (only Unicode space separators), per declared key.
SELECT check_name, affected_rows::BIGINT AS affected_rows, total_rows::BIGINT AS total_rows FROM (
  SELECT 'customers_customer_id_not_null' AS check_name, count(*) FILTER (WHERE coalesce(trim(customer_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') = '') AS affected_rows, count(*) AS total_rows FROM customers
  UNION ALL SELECT 'shop_orders_order_id_not_null', count(*) FILTER (WHERE coalesce(trim(order_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') = ''), count(*) FROM shop_orders
  UNION ALL SELECT 'products_product_id_not_null', count(*) FILTER (WHERE coalesce(trim(product_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') = ''), count(*) FROM products
  UNION ALL SELECT 'sellers_seller_id_not_null', count(*) FILTER (WHERE coalesce(trim(seller_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') = ''), count(*) FROM sellers
  UNION ALL SELECT 'marketing_qualified_leads_mql_id_not_null', count(*) FILTER (WHERE coalesce(trim(mql_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') = ''), count(*) FROM marketing_qualified_leads
  UNION ALL SELECT 'closed_deals_mql_id_not_null', count(*) FILTER (WHERE coalesce(trim(mql_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') = ''), count(*) FROM closed_deals
  UNION ALL SELECT 'order_items_order_id_and_order_item_id_not_null', count(*) FILTER (WHERE coalesce(trim(order_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') = '' OR coalesce(trim(order_item_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') = ''), count(*) FROM order_items
  UNION ALL SELECT 'order_payments_order_id_and_payment_sequential_not_null', count(*) FILTER (WHERE coalesce(trim(order_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') = '' OR coalesce(trim(payment_sequential, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') = ''), count(*) FROM order_payments
  UNION ALL SELECT 'product_category_name_translation_product_category_name_not_null', count(*) FILTER (WHERE coalesce(trim(product_category_name, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') = ''), count(*) FROM product_category_name_translation
)
