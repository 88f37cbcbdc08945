-- Customer names used by at least two customer ids.
SELECT customer_name, count(DISTINCT customer_id)::BIGINT AS customer_ids, count(*)::BIGINT AS lines
FROM order_lines WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
GROUP BY customer_name HAVING count(DISTINCT customer_id) >= 2
