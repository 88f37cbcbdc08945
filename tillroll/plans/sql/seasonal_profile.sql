-- Mean monthly revenue and median growth per calendar month from 2020, NULLs as 0.
WITH m AS (
    SELECT d.year, d.monthofyear, d.monthname, sum(f.totalsales)::DECIMAL(28,2) AS revenue
    FROM factsales f JOIN dimdate d USING (datekey)
    WHERE d.year >= 2020
    GROUP BY d.year, d.monthofyear, d.monthname
), l AS (
    SELECT *, lag(revenue) OVER (ORDER BY year, monthofyear) AS prev FROM m
), g AS (
    SELECT monthofyear, monthname, revenue, CASE WHEN prev IS NULL OR revenue IS NULL OR prev = 0 THEN NULL
            ELSE (sign(revenue - prev) * ((abs(revenue - prev) * 100)::HUGEINT * 20000 + (abs(prev) * 100)::HUGEINT)
                  // (2 * (abs(prev) * 100)::HUGEINT))::DECIMAL(38,2) / 100 END::DECIMAL(38,2) AS growth FROM l
)
SELECT monthofyear, monthname, avg(coalesce(revenue::DOUBLE, 0)) AS revenue,
       median(coalesce(growth::DOUBLE, 0)) AS mom_growth_pct
FROM g GROUP BY monthofyear, monthname
