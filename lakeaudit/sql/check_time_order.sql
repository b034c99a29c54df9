-- Rows whose later time is before the earlier one, among rows where both parse as YYYY-MM-DD[ HH:MM:SS].
WITH t AS (
  SELECT 'orders_approval_not_before_purchase' AS check_name, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END AS e, CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_approved_at AS TIMESTAMP) END AS l FROM shop_orders
  UNION ALL
  SELECT 'orders_carrier_handoff_not_before_approval' AS check_name, CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_approved_at AS TIMESTAMP) END AS e, CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_delivered_carrier_date AS TIMESTAMP) END AS l FROM shop_orders
  UNION ALL
  SELECT 'orders_customer_delivery_not_before_carrier_handoff' AS check_name, CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_delivered_carrier_date AS TIMESTAMP) END AS e, CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_delivered_customer_date AS TIMESTAMP) END AS l FROM shop_orders
)
SELECT check_name, count(*) FILTER (WHERE l < e)::BIGINT AS affected_rows, count(*) FILTER (WHERE e IS NOT NULL AND l IS NOT NULL)::BIGINT AS total_rows FROM t GROUP BY check_name
