-- RFM quartiles cut within each first-seen customer region.
WITH m AS (
    SELECT f.customerkey, count(*)::BIGINT AS frequency, sum(f.totalsales)::DECIMAL(28,2) AS monetary,
           datediff('day', max(d.fulldate), DATE '2023-01-01')::INTEGER AS recency_days
    FROM factsales f JOIN dimdate d USING (datekey)
    GROUP BY f.customerkey
)
SELECT m.customerkey, c.region, recency_days, frequency, monetary,
       ntile(4) OVER (PARTITION BY c.region ORDER BY recency_days ASC, m.customerkey)::INTEGER AS r_score,
       ntile(4) OVER (PARTITION BY c.region ORDER BY frequency DESC, m.customerkey)::INTEGER AS f_score,
       ntile(4) OVER (PARTITION BY c.region ORDER BY monetary DESC NULLS LAST, m.customerkey)::INTEGER AS m_score
FROM m JOIN dimcustomer c USING (customerkey)
