-- Persons on several customer rows, with their distinct non-NULL customer ids.
SELECT customer_unique_id, count(*)::BIGINT AS rows, count(DISTINCT customer_id)::BIGINT AS customer_ids
FROM customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id HAVING count(*) > 1
