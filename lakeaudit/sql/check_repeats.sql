-- Surplus occurrences of non-NULL values that should usually be single.
WITH g AS (
  SELECT 'orders_with_multiple_reviews' AS check_name, count(*) AS n FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id
  UNION ALL SELECT 'closed_deals_with_repeated_sellers', count(*) FROM closed_deals WHERE seller_id IS NOT NULL GROUP BY seller_id
  UNION ALL SELECT 'customers_with_repeated_unique_ids', count(*) FROM customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT check_name, coalesce(sum(n - 1), 0)::BIGINT AS affected_rows, coalesce(sum(n), 0)::BIGINT AS total_rows FROM g GROUP BY check_name
