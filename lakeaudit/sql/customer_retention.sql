-- Persons by month of their first order and months since.
WITH o AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) = 1
), c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_id DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1
), active AS (
  SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', CASE WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(o.order_purchase_timestamp AS TIMESTAMP) END)::DATE AS month
  FROM o JOIN c USING (customer_id)
), cohorts AS (
  SELECT person, min(month) AS cohort_month FROM active WHERE person IS NOT NULL AND month IS NOT NULL GROUP BY person
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, count(*) AS customers, any_value(cohort_size) AS cohort_size,
  count(*) / any_value(cohort_size) AS retention
FROM active JOIN cohorts USING (person) JOIN sizes USING (cohort_month) WHERE month IS NOT NULL GROUP BY cohort_month, 2
