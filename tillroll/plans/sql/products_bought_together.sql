-- Pairs of products in one order.
WITH contents AS (SELECT DISTINCT order_id, product_id FROM staging WHERE order_id IS NOT NULL),
each_one AS (SELECT product_id, count(*) AS orders FROM contents GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS orders
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       p.orders * (SELECT count(DISTINCT order_id) FROM contents)::DOUBLE / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs p JOIN each_one a ON a.product_id = product_a JOIN each_one b ON b.product_id = product_b
