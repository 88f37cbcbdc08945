-- Active customers and revenue by first-purchase month and months since.
WITH l AS (
    SELECT f.customerkey, date_trunc('month', d.fulldate)::DATE AS month, f.totalsales
    FROM factsales f JOIN dimdate d USING (datekey)
), c AS (
    SELECT customerkey, min(month) AS cohort_month FROM l GROUP BY customerkey
)
SELECT c.cohort_month, datediff('month', c.cohort_month, l.month)::INTEGER AS months_since,
       count(DISTINCT l.customerkey)::BIGINT AS customers, sum(l.totalsales)::DECIMAL(28,2) AS revenue
FROM l JOIN c USING (customerkey)
GROUP BY 1, 2
