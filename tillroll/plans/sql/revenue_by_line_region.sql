-- Revenue and lines per region printed on each line.
SELECT region, sum(sales)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS lines
FROM staging GROUP BY region
