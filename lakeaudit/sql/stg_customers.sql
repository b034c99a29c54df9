-- Customers, the five source columns unchanged. A value that does not convert fails the query.
SELECT
  customer_id AS customer_id,
  customer_unique_id AS customer_unique_id,
  customer_zip_code_prefix AS customer_zip_code_prefix,
  customer_city AS customer_city,
  customer_state AS customer_state
FROM customers
