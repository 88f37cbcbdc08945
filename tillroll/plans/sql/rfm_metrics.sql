-- Per-customer last purchase, line count, spend and days to 2023-01-01.
SELECT f.customerkey, max(d.fulldate) AS last_purchase, count(*)::BIGINT AS frequency,
       sum(f.totalsales)::DECIMAL(28,2) AS monetary,
       datediff('day', max(d.fulldate), DATE '2023-01-01')::INTEGER AS recency_days
FROM factsales f JOIN dimdate d USING (datekey)
GROUP BY f.customerkey
