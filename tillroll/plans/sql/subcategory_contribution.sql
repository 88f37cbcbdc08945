-- Sub-category revenue as a share of its category and of all revenue.
WITH g AS (
    SELECT p.category, p.subcategory, sum(f.totalsales)::DECIMAL(28,2) AS total_revenue
    FROM factsales f JOIN dimproduct p USING (productkey)
    GROUP BY p.category, p.subcategory
), t AS (SELECT sum(totalsales) AS total FROM factsales)
SELECT category, subcategory, total_revenue,
       CASE WHEN sum(total_revenue) OVER (PARTITION BY category) = 0 THEN NULL
            ELSE total_revenue::DOUBLE * 100 / (sum(total_revenue) OVER (PARTITION BY category))::DOUBLE END AS pct_of_category,
       CASE WHEN t.total = 0 THEN NULL ELSE total_revenue::DOUBLE * 100 / t.total::DOUBLE END AS pct_of_total
FROM g, t
