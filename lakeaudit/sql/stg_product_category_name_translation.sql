-- Category translation, both columns unchanged. A value that does not convert fails the query.
SELECT
  product_category_name AS product_category_name,
  product_category_name_english AS product_category_name_english
FROM product_category_name_translation
