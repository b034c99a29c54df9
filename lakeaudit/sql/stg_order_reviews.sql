-- Reviews with strict integer score, request date and answer time. A value that does not convert fails the query.
SELECT
  review_id AS review_id,
  order_id AS order_id,
  CASE WHEN review_score IS NULL THEN NULL WHEN regexp_full_match(review_score, '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) IS NOT NULL THEN try_cast(try_cast(review_score AS DECIMAL(38,0)) AS INTEGER) ELSE error('cannot cast order_reviews.review_score to int: ' || review_score) END AS review_score,
  review_comment_title AS review_comment_title,
  review_comment_message AS review_comment_message,
  CASE WHEN review_creation_date IS NULL THEN NULL WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(review_creation_date AS TIMESTAMP) IS NOT NULL THEN CAST(try_cast(review_creation_date AS TIMESTAMP) AS DATE) ELSE error('cannot cast order_reviews.review_creation_date to date: ' || review_creation_date) END AS review_request_date,
  CASE WHEN review_answer_timestamp IS NULL THEN NULL WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(review_answer_timestamp AS TIMESTAMP) IS NOT NULL THEN try_cast(review_answer_timestamp AS TIMESTAMP) ELSE error('cannot cast order_reviews.review_answer_timestamp to timestamp_ntz: ' || review_answer_timestamp) END AS review_answered_at
FROM order_reviews
