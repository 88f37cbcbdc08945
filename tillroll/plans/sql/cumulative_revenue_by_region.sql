-- Daily revenue and running total per first-seen customer region.
WITH g AS (
    SELECT c.region, d.fulldate, sum(f.totalsales)::DECIMAL(28,2) AS daily_revenue
    FROM factsales f JOIN dimdate d USING (datekey) JOIN dimcustomer c USING (customerkey)
    GROUP BY c.region, d.fulldate
)
SELECT region, fulldate, daily_revenue,
       sum(daily_revenue) OVER (PARTITION BY region ORDER BY fulldate
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,2) AS cumulative_revenue
FROM g
