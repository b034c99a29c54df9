-- One row per order; of rows sharing a key the greatest counts.
WITH o AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) = 1
), c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_id DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1
), i AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY order_id DESC NULLS LAST, order_item_id DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1
), p AS (
  SELECT * FROM order_payments
  QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY order_id DESC NULLS LAST, payment_sequential DESC NULLS LAST, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST) = 1
), r AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY review_id DESC NULLS LAST, order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) = 1
), scores AS (
  SELECT order_id, avg(score) AS review_score FROM (
    SELECT order_id, CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(review_score AS DOUBLE) END AS score FROM r
  ) WHERE score BETWEEN 1 AND 5 GROUP BY order_id
), basket AS (
  SELECT order_id, count(*) AS n, CASE WHEN coalesce(sum(CASE WHEN regexp_full_match(price, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(price AS DECIMAL(18,2)) END), sum(CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(freight_value AS DECIMAL(18,2)) END)) IS NOT NULL THEN coalesce(sum(CASE WHEN regexp_full_match(price, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(price AS DECIMAL(18,2)) END), 0) + coalesce(sum(CASE WHEN regexp_full_match(freight_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(freight_value AS DECIMAL(18,2)) END), 0) END::DECIMAL(38,2) AS total FROM i GROUP BY order_id
), paid AS (
  SELECT order_id, CASE WHEN coalesce(sum(CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(payment_value AS DECIMAL(18,2)) END)) IS NOT NULL THEN coalesce(sum(CASE WHEN regexp_full_match(payment_value, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(payment_value AS DECIMAL(18,2)) END), 0) END::DECIMAL(38,2) AS total FROM p GROUP BY order_id
)
SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_status,
  CASE WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(o.order_purchase_timestamp AS TIMESTAMP) END AS purchased_at,
  CASE WHEN regexp_full_match(o.order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(o.order_approved_at AS TIMESTAMP) END AS approved_at,
  CASE WHEN regexp_full_match(o.order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(o.order_delivered_carrier_date AS TIMESTAMP) END AS delivered_to_carrier_at,
  CASE WHEN regexp_full_match(o.order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(o.order_delivered_customer_date AS TIMESTAMP) END AS delivered_to_customer_at,
  CASE WHEN regexp_full_match(o.order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(o.order_estimated_delivery_date AS TIMESTAMP) END AS estimated_delivery_at,
  coalesce(basket.n, 0) AS item_count, basket.total AS items_total, paid.total AS payments_total, scores.review_score
FROM o LEFT JOIN c USING (customer_id) LEFT JOIN basket ON basket.order_id = o.order_id
LEFT JOIN paid ON paid.order_id = o.order_id LEFT JOIN scores ON scores.order_id = o.order_id
