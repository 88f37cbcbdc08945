-- Products printed under more than one name, with the first-seen name.
SELECT product_id, count(DISTINCT product_name)::BIGINT AS names, arg_min_null(product_name, row_id) AS first_name
FROM order_lines GROUP BY product_id HAVING count(DISTINCT product_name) > 1
