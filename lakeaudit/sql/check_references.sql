-- Child rows with a populated key (not blank after trimming) that equals no parent key (untrimmed), per declared reference.
WITH r AS (
  SELECT 'shop_orders_customer_id_references_customers' AS check_name, c.customer_id AS value, (SELECT count(*) FROM customers p WHERE p.customer_id = c.customer_id) > 0 AS matched FROM shop_orders c WHERE coalesce(trim(c.customer_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') <> ''
  UNION ALL
  SELECT 'order_items_order_id_references_shop_orders' AS check_name, c.order_id AS value, (SELECT count(*) FROM shop_orders p WHERE p.order_id = c.order_id) > 0 AS matched FROM order_items c WHERE coalesce(trim(c.order_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') <> ''
  UNION ALL
  SELECT 'order_items_product_id_references_products' AS check_name, c.product_id AS value, (SELECT count(*) FROM products p WHERE p.product_id = c.product_id) > 0 AS matched FROM order_items c WHERE coalesce(trim(c.product_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') <> ''
  UNION ALL
  SELECT 'order_items_seller_id_references_sellers' AS check_name, c.seller_id AS value, (SELECT count(*) FROM sellers p WHERE p.seller_id = c.seller_id) > 0 AS matched FROM order_items c WHERE coalesce(trim(c.seller_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') <> ''
  UNION ALL
  SELECT 'order_payments_order_id_references_shop_orders' AS check_name, c.order_id AS value, (SELECT count(*) FROM shop_orders p WHERE p.order_id = c.order_id) > 0 AS matched FROM order_payments c WHERE coalesce(trim(c.order_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') <> ''
  UNION ALL
  SELECT 'order_reviews_order_id_references_shop_orders' AS check_name, c.order_id AS value, (SELECT count(*) FROM shop_orders p WHERE p.order_id = c.order_id) > 0 AS matched FROM order_reviews c WHERE coalesce(trim(c.order_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') <> ''
  UNION ALL
  SELECT 'products_product_category_name_references_product_category_name_translation' AS check_name, c.product_category_name AS value, (SELECT count(*) FROM product_category_name_translation p WHERE p.product_category_name = c.product_category_name) > 0 AS matched FROM products c WHERE coalesce(trim(c.product_category_name, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') <> ''
  UNION ALL
  SELECT 'closed_deals_mql_id_references_marketing_qualified_leads' AS check_name, c.mql_id AS value, (SELECT count(*) FROM marketing_qualified_leads p WHERE p.mql_id = c.mql_id) > 0 AS matched FROM closed_deals c WHERE coalesce(trim(c.mql_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') <> ''
  UNION ALL
  SELECT 'closed_deals_seller_id_references_sellers' AS check_name, c.seller_id AS value, (SELECT count(*) FROM sellers p WHERE p.seller_id = c.seller_id) > 0 AS matched FROM closed_deals c WHERE coalesce(trim(c.seller_id, chr(32)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8239)||chr(8287)||chr(12288)), '') <> ''
)
SELECT check_name, count(*) FILTER (WHERE NOT matched)::BIGINT AS affected_rows, count(*)::BIGINT AS total_rows FROM r GROUP BY check_name
