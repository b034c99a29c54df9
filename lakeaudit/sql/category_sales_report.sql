-- Items of orders with a purchase time, by month and English category name.
WITH o AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) = 1
), i AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY order_id DESC NULLS LAST, order_item_id DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1
), d AS (
  SELECT * FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_id DESC NULLS LAST, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST) = 1
), sold AS (
  SELECT date_trunc('month', CASE WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(o.order_purchase_timestamp AS TIMESTAMP) END)::DATE AS month,
    coalesce(trim(n.product_category_name_english), d.product_category_name) AS category, CASE WHEN regexp_full_match(i.price, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(i.price AS DECIMAL(18,2)) END AS price
  FROM i JOIN o USING (order_id) LEFT JOIN d ON d.product_id = i.product_id
  LEFT JOIN product_category_name_translation n ON n.product_category_name = d.product_category_name
), sales AS (
  SELECT month, category, count(*) AS items, coalesce(sum(price), 0)::DECIMAL(38,2) AS revenue
  FROM sold WHERE month IS NOT NULL GROUP BY month, category
)
SELECT a.month, a.category, a.items, a.revenue,
  a.revenue::DOUBLE / nullif((SELECT sum(revenue) FROM sales w WHERE w.month = a.month), 0)::DOUBLE AS revenue_share,
  (a.revenue - coalesce(b.revenue, 0))::DECIMAL(38,2) AS revenue_change
FROM sales a LEFT JOIN sales b ON b.month = a.month - INTERVAL 1 MONTH AND b.category IS NOT DISTINCT FROM a.category
