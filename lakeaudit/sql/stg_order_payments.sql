-- Payments with strict integer sequence and installments and money value. A value that does not convert fails the query.
SELECT
  order_id AS order_id,
  CASE WHEN payment_sequential IS NULL THEN NULL WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(try_cast(payment_sequential AS DECIMAL(38,0)) AS INTEGER) IS NOT NULL THEN try_cast(try_cast(payment_sequential AS DECIMAL(38,0)) AS INTEGER) ELSE error('cannot cast order_payments.payment_sequential to int: ' || payment_sequential) END AS payment_sequential,
  payment_type AS payment_type,
  CASE WHEN payment_installments IS NULL THEN NULL WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(try_cast(payment_installments AS DECIMAL(38,0)) AS INTEGER) IS NOT NULL THEN try_cast(try_cast(payment_installments AS DECIMAL(38,0)) AS INTEGER) ELSE error('cannot cast order_payments.payment_installments to int: ' || payment_installments) END AS payment_installments,
  CASE WHEN payment_value IS NULL THEN NULL WHEN regexp_full_match(payment_value, '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(payment_value AS DECIMAL(18,2)) IS NOT NULL THEN try_cast(payment_value AS DECIMAL(18,2)) ELSE error('cannot cast order_payments.payment_value to decimal(18,2): ' || payment_value) END AS payment_value
FROM order_payments
