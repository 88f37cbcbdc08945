-- One profile row per customer member.
SELECT c.customerkey, c.customerid, c.customername, c.region, min(d.fulldate) AS first_purchase,
       max(d.fulldate) AS last_purchase, count(DISTINCT f.orderid)::BIGINT AS orders,
       count(*)::BIGINT AS lines, sum(f.totalsales)::DECIMAL(28,2) AS revenue
FROM factsales f JOIN dimdate d USING (datekey) JOIN dimcustomer c USING (customerkey)
GROUP BY c.customerkey, c.customerid, c.customername, c.region
