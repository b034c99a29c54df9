-- Staged item and payment rows with a negative amount or installment count; NULL when a read column fails its cast.
SELECT 'stg_order_items' AS model, CASE WHEN count(*) FILTER (WHERE (price IS NOT NULL AND (CASE WHEN regexp_full_match(price, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(price AS DECIMAL(18,2)) END) IS NULL) OR (freight_value IS NOT NULL AND (CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(freight_value AS DECIMAL(18,2)) END) IS NULL)) > 0 THEN NULL ELSE count(*) FILTER (WHERE coalesce((CASE WHEN regexp_full_match(price, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(price AS DECIMAL(18,2)) END) < 0, false) OR coalesce((CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(freight_value AS DECIMAL(18,2)) END) < 0, false)) END::BIGINT AS failures FROM order_items
UNION ALL
SELECT 'stg_order_payments' AS model, CASE WHEN count(*) FILTER (WHERE (payment_installments IS NOT NULL AND (CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_installments AS DECIMAL(38,0)) AS INTEGER) END) IS NULL) OR (payment_value IS NOT NULL AND (CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(payment_value AS DECIMAL(18,2)) END) IS NULL)) > 0 THEN NULL ELSE count(*) FILTER (WHERE coalesce((CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(try_cast(payment_installments AS DECIMAL(38,0)) AS INTEGER) END) < 0, false) OR coalesce((CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(payment_value AS DECIMAL(18,2)) END) < 0, false)) END::BIGINT AS failures FROM order_payments
