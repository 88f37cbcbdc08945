-- Revenue and lines carrying an order id per first-seen product category.
SELECT p.category, sum(f.totalsales)::DECIMAL(28,2) AS total_revenue,
       count(f.orderid)::BIGINT AS total_orders
FROM factsales f JOIN dimproduct p USING (productkey)
GROUP BY p.category
