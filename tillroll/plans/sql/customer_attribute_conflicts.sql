-- Customers whose lines disagree on (city, state, region), with the first-seen region.
SELECT customer_id, count(DISTINCT (city, state, region))::BIGINT AS addresses, count(*)::BIGINT AS lines,
       arg_min_null(region, row_id) AS first_region
FROM order_lines WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT (city, state, region)) > 1
