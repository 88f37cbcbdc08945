-- Revenue and lines per calendar quarter.
SELECT d.year, d.quarter, sum(f.totalsales)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS lines
FROM factsales f JOIN dimdate d USING (datekey)
GROUP BY d.year, d.quarter
