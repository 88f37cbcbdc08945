-- The five best-selling (name, sub-category) groups within each category.
WITH g AS (
    SELECT p.category, p.productname, p.subcategory, sum(f.totalsales)::DECIMAL(28,2) AS total_revenue
    FROM factsales f JOIN dimproduct p USING (productkey)
    GROUP BY p.category, p.productname, p.subcategory
), r AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST,
                                 productname ASC NULLS LAST, subcategory ASC NULLS LAST)::INTEGER AS revenue_rank
    FROM g
)
SELECT category, revenue_rank, productname, subcategory, total_revenue FROM r WHERE revenue_rank <= 5
