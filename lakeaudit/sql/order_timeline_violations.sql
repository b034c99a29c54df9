-- Orders breaking each time-order rule on any of their rows.
WITH t AS (SELECT order_id,
  coalesce(CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_approved_at AS TIMESTAMP) END < CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END, false) AS a,
  coalesce(CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_delivered_carrier_date AS TIMESTAMP) END < CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_approved_at AS TIMESTAMP) END, false) AS b,
  coalesce(CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_delivered_customer_date AS TIMESTAMP) END < CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_delivered_carrier_date AS TIMESTAMP) END, false) AS c
  FROM shop_orders WHERE order_id IS NOT NULL)
SELECT order_id, bool_or(a) AS approval_before_purchase, bool_or(b) AS carrier_before_approval, bool_or(c) AS delivery_before_carrier FROM t GROUP BY order_id HAVING bool_or(a) OR bool_or(b) OR bool_or(c)
