-- Orders on both sides whose items plus freight differ from payments by more than one cent.
WITH i AS (SELECT order_id, sum(CASE WHEN regexp_full_match(price, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(price AS DECIMAL(18,2)) END) AS p, sum(CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(freight_value AS DECIMAL(18,2)) END) AS f FROM order_items GROUP BY order_id),
     y AS (SELECT order_id, sum(CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(payment_value AS DECIMAL(18,2)) END) AS v FROM order_payments GROUP BY order_id)
SELECT 'orders_item_and_payment_value_reconciliation' AS check_name,
  count(*) FILTER (WHERE abs(p + f - v) > 0.01)::BIGINT AS affected_rows, count(*)::BIGINT AS total_rows
FROM i JOIN y USING (order_id)
