-- The five biggest-spending customer accounts within each first-seen region.
WITH g AS (
    SELECT c.region, c.customerid, c.customername, sum(f.totalsales)::DECIMAL(28,2) AS total_spent
    FROM factsales f JOIN dimcustomer c USING (customerkey)
    GROUP BY c.region, c.customerid, c.customername
), r AS (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_spent DESC NULLS LAST,
                                 customerid ASC NULLS LAST)::INTEGER AS revenue_rank
    FROM g
)
SELECT region, revenue_rank, customerid, customername, total_spent FROM r WHERE revenue_rank <= 5
