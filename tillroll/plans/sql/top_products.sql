-- The ten best-selling product groups by name and classification.
SELECT p.productname, p.category, p.subcategory, sum(f.totalsales)::DECIMAL(28,2) AS total_revenue
FROM factsales f JOIN dimproduct p USING (productkey)
GROUP BY p.productname, p.category, p.subcategory
ORDER BY total_revenue DESC NULLS LAST, p.productname ASC NULLS LAST, p.category ASC NULLS LAST,
         p.subcategory ASC NULLS LAST
LIMIT 10
