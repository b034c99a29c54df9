-- Products with corrected length names, strict integer counts and double measures. A value that does not convert fails the query.
SELECT
  product_id AS product_id,
  product_category_name AS product_category_name,
  CASE WHEN product_name_lenght IS NULL THEN NULL WHEN regexp_full_match(product_name_lenght, '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(try_cast(product_name_lenght AS DECIMAL(38,0)) AS INTEGER) IS NOT NULL THEN try_cast(try_cast(product_name_lenght AS DECIMAL(38,0)) AS INTEGER) ELSE error('cannot cast products.product_name_lenght to int: ' || product_name_lenght) END AS product_name_length,
  CASE WHEN product_description_lenght IS NULL THEN NULL WHEN regexp_full_match(product_description_lenght, '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(try_cast(product_description_lenght AS DECIMAL(38,0)) AS INTEGER) IS NOT NULL THEN try_cast(try_cast(product_description_lenght AS DECIMAL(38,0)) AS INTEGER) ELSE error('cannot cast products.product_description_lenght to int: ' || product_description_lenght) END AS product_description_length,
  CASE WHEN product_photos_qty IS NULL THEN NULL WHEN regexp_full_match(product_photos_qty, '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(try_cast(product_photos_qty AS DECIMAL(38,0)) AS INTEGER) IS NOT NULL THEN try_cast(try_cast(product_photos_qty AS DECIMAL(38,0)) AS INTEGER) ELSE error('cannot cast products.product_photos_qty to int: ' || product_photos_qty) END AS product_photo_count,
  CASE WHEN product_weight_g IS NULL THEN NULL WHEN regexp_full_match(product_weight_g, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(product_weight_g AS DOUBLE) ELSE error('cannot cast products.product_weight_g to double: ' || product_weight_g) END AS product_weight_g,
  CASE WHEN product_length_cm IS NULL THEN NULL WHEN regexp_full_match(product_length_cm, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(product_length_cm AS DOUBLE) ELSE error('cannot cast products.product_length_cm to double: ' || product_length_cm) END AS product_length_cm,
  CASE WHEN product_height_cm IS NULL THEN NULL WHEN regexp_full_match(product_height_cm, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(product_height_cm AS DOUBLE) ELSE error('cannot cast products.product_height_cm to double: ' || product_height_cm) END AS product_height_cm,
  CASE WHEN product_width_cm IS NULL THEN NULL WHEN regexp_full_match(product_width_cm, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(product_width_cm AS DOUBLE) ELSE error('cannot cast products.product_width_cm to double: ' || product_width_cm) END AS product_width_cm
FROM products
