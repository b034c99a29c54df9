-- Orders with the five order times strictly cast and renamed. A value that does not convert fails the query.
SELECT
  order_id AS order_id,
  customer_id AS customer_id,
  order_status AS order_status,
  CASE WHEN order_purchase_timestamp IS NULL THEN NULL WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(order_purchase_timestamp AS TIMESTAMP) IS NOT NULL THEN try_cast(order_purchase_timestamp AS TIMESTAMP) ELSE error('cannot cast shop_orders.order_purchase_timestamp to timestamp_ntz: ' || order_purchase_timestamp) END AS purchased_at,
  CASE WHEN order_approved_at IS NULL THEN NULL WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(order_approved_at AS TIMESTAMP) IS NOT NULL THEN try_cast(order_approved_at AS TIMESTAMP) ELSE error('cannot cast shop_orders.order_approved_at to timestamp_ntz: ' || order_approved_at) END AS approved_at,
  CASE WHEN order_delivered_carrier_date IS NULL THEN NULL WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(order_delivered_carrier_date AS TIMESTAMP) IS NOT NULL THEN try_cast(order_delivered_carrier_date AS TIMESTAMP) ELSE error('cannot cast shop_orders.order_delivered_carrier_date to timestamp_ntz: ' || order_delivered_carrier_date) END AS delivered_to_carrier_at,
  CASE WHEN order_delivered_customer_date IS NULL THEN NULL WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(order_delivered_customer_date AS TIMESTAMP) IS NOT NULL THEN try_cast(order_delivered_customer_date AS TIMESTAMP) ELSE error('cannot cast shop_orders.order_delivered_customer_date to timestamp_ntz: ' || order_delivered_customer_date) END AS delivered_to_customer_at,
  CASE WHEN order_estimated_delivery_date IS NULL THEN NULL WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(order_estimated_delivery_date AS TIMESTAMP) IS NOT NULL THEN try_cast(order_estimated_delivery_date AS TIMESTAMP) ELSE error('cannot cast shop_orders.order_estimated_delivery_date to timestamp_ntz: ' || order_estimated_delivery_date) END AS estimated_delivery_at
FROM shop_orders
