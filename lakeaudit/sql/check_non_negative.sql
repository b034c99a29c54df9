-- Rows where any amount, parsed as a decimal number rounded to cents, is below zero.
SELECT 'order_items_non_negative_values' AS check_name,
  count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(price, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(price AS DECIMAL(18,2)) END < 0, false) OR coalesce(CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(freight_value AS DECIMAL(18,2)) END < 0, false))::BIGINT AS affected_rows,
  count(*)::BIGINT AS total_rows FROM order_items
UNION ALL
SELECT 'order_payments_non_negative_value', count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(payment_value AS DECIMAL(18,2)) END < 0, false))::BIGINT, count(*)::BIGINT FROM order_payments
