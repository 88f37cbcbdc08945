-- Revenue, profit and line count per first-seen product category.
SELECT p.category, sum(f.totalsales)::DECIMAL(28,2) AS total_revenue,
       sum(f.totalprofit)::DECIMAL(28,2) AS total_profit, count(*)::BIGINT AS total_orders
FROM factsales f JOIN dimproduct p USING (productkey)
GROUP BY p.category
