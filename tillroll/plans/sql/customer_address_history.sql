-- Address periods from the last line of each order date.
WITH once AS (
    SELECT DISTINCT ON (row_id) * FROM staging WHERE customer_id IS NOT NULL ORDER BY row_id
), days AS (
    SELECT customer_id, order_date, arg_max({'r': region, 's': state, 'c': city}, row_id) AS place,
           count(*) AS lines, sum(sales) AS revenue
    FROM once GROUP BY ALL
), moves AS (
    SELECT *, place IS DISTINCT FROM lag(place) OVER w OR lag(order_date) OVER w IS NULL AS moved
    FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
), numbered AS (
    SELECT *, sum(moved::INT) OVER (PARTITION BY customer_id ORDER BY order_date) AS period FROM moves
), periods AS (
    SELECT customer_id, period, min(order_date) AS valid_from, any_value(place) AS place,
           sum(lines)::BIGINT AS lines, sum(revenue)::DECIMAL(28,2) AS revenue
    FROM numbered GROUP BY customer_id, period
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY period) - 1 AS valid_to,
       place.r AS region, place.s AS state, place.c AS city, lines, revenue
FROM periods
