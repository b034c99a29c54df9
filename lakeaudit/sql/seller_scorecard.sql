-- Sellers of the items whose order exists.
WITH o AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) = 1
), i AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY order_id DESC NULLS LAST, order_item_id DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1
), r AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY review_id DESC NULLS LAST, order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) = 1
), s AS (
  SELECT * FROM sellers
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY seller_id DESC NULLS LAST, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST) = 1
), scores AS (
  SELECT order_id, avg(score) AS review_score FROM (
    SELECT order_id, CASE WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(review_score AS DOUBLE) END AS score FROM r
  ) WHERE score BETWEEN 1 AND 5 GROUP BY order_id
), sold AS (
  SELECT i.seller_id, i.order_id, o.order_status, CASE WHEN regexp_full_match(i.price, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(i.price AS DECIMAL(18,2)) END AS price,
    (CASE WHEN regexp_full_match(o.order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(o.order_delivered_carrier_date AS TIMESTAMP) END) > (CASE WHEN regexp_full_match(i.shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(i.shipping_limit_date AS TIMESTAMP) END) AS late
  FROM i JOIN o USING (order_id)
), totals AS (
  SELECT seller_id, coalesce(sum(price), 0)::DECIMAL(38,2) AS revenue, avg(late::INT) AS late_dispatch_rate FROM sold GROUP BY seller_id
), per_order AS (
  SELECT x.seller_id, count(*) AS orders, avg((x.order_status = 'canceled')::INT) AS canceled_rate, avg(scores.review_score) AS review_score
  FROM (SELECT DISTINCT seller_id, order_id, order_status FROM sold) x LEFT JOIN scores USING (order_id) GROUP BY x.seller_id
)
SELECT t.seller_id, s.seller_state, p.orders, t.revenue, t.late_dispatch_rate, p.canceled_rate, p.review_score,
  rank() OVER (PARTITION BY s.seller_state ORDER BY t.revenue DESC) AS state_rank
FROM totals t JOIN per_order p USING (seller_id) LEFT JOIN s ON s.seller_id = t.seller_id
