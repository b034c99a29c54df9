-- Order items with strict integer item number, shipping deadline and money. A value that does not convert fails the query.
SELECT
  order_id AS order_id,
  CASE WHEN order_item_id IS NULL THEN NULL WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(try_cast(order_item_id AS DECIMAL(38,0)) AS INTEGER) IS NOT NULL THEN try_cast(try_cast(order_item_id AS DECIMAL(38,0)) AS INTEGER) ELSE error('cannot cast order_items.order_item_id to int: ' || order_item_id) END AS order_item_id,
  product_id AS product_id,
  seller_id AS seller_id,
  CASE WHEN shipping_limit_date IS NULL THEN NULL WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(shipping_limit_date AS TIMESTAMP) IS NOT NULL THEN try_cast(shipping_limit_date AS TIMESTAMP) ELSE error('cannot cast order_items.shipping_limit_date to timestamp_ntz: ' || shipping_limit_date) END AS shipping_limit_at,
  CASE WHEN price IS NULL THEN NULL WHEN regexp_full_match(price, '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(price AS DECIMAL(18,2)) IS NOT NULL THEN try_cast(price AS DECIMAL(18,2)) ELSE error('cannot cast order_items.price to decimal(18,2): ' || price) END AS price,
  CASE WHEN freight_value IS NULL THEN NULL WHEN regexp_full_match(freight_value, '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(freight_value AS DECIMAL(18,2)) IS NOT NULL THEN try_cast(freight_value AS DECIMAL(18,2)) ELSE error('cannot cast order_items.freight_value to decimal(18,2): ' || freight_value) END AS freight_value
FROM order_items
