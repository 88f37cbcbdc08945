-- The ten biggest spenders grouped by name, segment and region.
SELECT c.customername, c.segment, c.region, sum(f.totalsales)::DECIMAL(28,2) AS total_spent
FROM factsales f JOIN dimcustomer c USING (customerkey)
GROUP BY c.customername, c.segment, c.region
ORDER BY total_spent DESC NULLS LAST, c.customername ASC NULLS LAST, c.segment ASC NULLS LAST,
         c.region ASC NULLS LAST
LIMIT 10
