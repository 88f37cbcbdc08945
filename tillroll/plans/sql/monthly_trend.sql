-- Revenue per calendar month with a YYYY-MM label.
SELECT d.year, d.monthofyear, d.monthname, sum(f.totalsales)::DECIMAL(28,2) AS monthly_revenue,
       printf('%04d-%02d', d.year, d.monthofyear) AS period
FROM factsales f JOIN dimdate d USING (datekey)
GROUP BY d.year, d.monthofyear, d.monthname
