-- Distinct orders, revenue and average order value per month.
SELECT d.year, d.monthofyear, count(DISTINCT f.orderid)::BIGINT AS orders,
       sum(f.totalsales)::DECIMAL(28,2) AS revenue,
       sum(f.totalsales)::DOUBLE / count(DISTINCT f.orderid) AS avg_order_value
FROM factsales f JOIN dimdate d USING (datekey)
WHERE f.orderid IS NOT NULL
GROUP BY d.year, d.monthofyear
