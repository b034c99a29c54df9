-- Leads, deals and later sales per origin; NULL is an origin.
WITH l AS (
  SELECT * FROM marketing_qualified_leads
  QUALIFY row_number() OVER (PARTITION BY mql_id ORDER BY mql_id DESC NULLS LAST, first_contact_date DESC NULLS LAST, landing_page_id DESC NULLS LAST, origin DESC NULLS LAST) = 1
), d AS (
  SELECT * FROM closed_deals
  QUALIFY row_number() OVER (PARTITION BY mql_id ORDER BY mql_id DESC NULLS LAST, seller_id DESC NULLS LAST, sdr_id DESC NULLS LAST, sr_id DESC NULLS LAST, won_date DESC NULLS LAST, business_segment DESC NULLS LAST, lead_type DESC NULLS LAST, lead_behaviour_profile DESC NULLS LAST, has_company DESC NULLS LAST, has_gtin DESC NULLS LAST, average_stock DESC NULLS LAST, business_type DESC NULLS LAST, declared_product_catalog_size DESC NULLS LAST, declared_monthly_revenue DESC NULLS LAST) = 1
), o AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) = 1
), i AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY order_id DESC NULLS LAST, order_item_id DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) = 1
), led AS (
  SELECT origin, d.mql_id AS deal, seller_id, CASE WHEN regexp_full_match(won_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(won_date AS TIMESTAMP) END AS won_at,
    date_diff('day', (CASE WHEN regexp_full_match(first_contact_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(first_contact_date AS TIMESTAMP) END)::DATE, (CASE WHEN regexp_full_match(won_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(won_date AS TIMESTAMP) END)::DATE) AS days
  FROM l LEFT JOIN d ON l.mql_id = d.mql_id
), funnel AS (
  SELECT origin, count(*) AS leads, count(deal) AS won, median(days) AS median_days FROM led GROUP BY origin
), items AS (
  SELECT DISTINCT origin, i.order_id, i.order_item_id, i.seller_id, CASE WHEN regexp_full_match(price, '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(price AS DECIMAL(18,2)) END AS price
  FROM i JOIN o USING (order_id) JOIN led ON led.seller_id = i.seller_id AND CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END >= won_at
), sales AS (
  SELECT origin, count(DISTINCT seller_id) AS sellers, sum(price) AS revenue FROM items GROUP BY origin
)
SELECT f.origin, leads, won, won / leads AS conversion_rate, median_days, coalesce(sellers, 0) AS selling_sellers,
  coalesce(revenue, 0)::DECIMAL(38,2) AS revenue
FROM funnel f LEFT JOIN sales s ON f.origin IS NOT DISTINCT FROM s.origin
