-- Sellers, the four source columns unchanged. A value that does not convert fails the query.
SELECT
  seller_id AS seller_id,
  seller_zip_code_prefix AS seller_zip_code_prefix,
  seller_city AS seller_city,
  seller_state AS seller_state
FROM sellers
