-- Revenue and lines with an order id per first-seen customer region.
SELECT c.region, sum(f.totalsales)::DECIMAL(28,2) AS total_revenue,
       count(f.orderid)::BIGINT AS total_orders
FROM factsales f JOIN dimcustomer c USING (customerkey)
GROUP BY c.region
