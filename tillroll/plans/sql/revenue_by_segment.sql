-- Revenue, lines and buying customers per customer segment.
SELECT c.segment, sum(f.totalsales)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS lines,
       count(DISTINCT f.customerkey)::BIGINT AS customers
FROM factsales f JOIN dimcustomer c USING (customerkey)
GROUP BY c.segment
