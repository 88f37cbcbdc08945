-- Revenue, lines and selling days on weekends against weekdays.
SELECT d.isweekend, sum(f.totalsales)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS lines,
       count(DISTINCT d.fulldate)::BIGINT AS days
FROM factsales f JOIN dimdate d USING (datekey)
GROUP BY d.isweekend
