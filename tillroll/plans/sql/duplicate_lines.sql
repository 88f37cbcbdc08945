-- row_id values delivered more than once.
SELECT row_id, count(*)::BIGINT AS copies FROM order_lines GROUP BY row_id HAVING count(*) > 1
