-- Revenue matrix of product category by customer region.
SELECT p.category, c.region, sum(f.totalsales)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS lines
FROM factsales f JOIN dimproduct p USING (productkey) JOIN dimcustomer c USING (customerkey)
GROUP BY p.category, c.region
