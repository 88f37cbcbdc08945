-- Region revenue, share of all revenue and rank with gaps.
WITH g AS (
    SELECT c.region, sum(f.totalsales)::DECIMAL(28,2) AS total_revenue
    FROM factsales f JOIN dimcustomer c USING (customerkey)
    GROUP BY c.region
), t AS (SELECT sum(totalsales) AS total FROM factsales)
SELECT region, total_revenue,
       CASE WHEN t.total = 0 THEN NULL ELSE total_revenue::DOUBLE * 100 / t.total::DOUBLE END AS pct_of_total,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST)::INTEGER AS revenue_rank
FROM g, t
