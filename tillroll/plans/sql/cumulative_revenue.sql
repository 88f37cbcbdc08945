-- Daily revenue and its running total in date order.
WITH d AS (
    SELECT dd.fulldate, sum(f.totalsales)::DECIMAL(28,2) AS daily_revenue
    FROM factsales f JOIN dimdate dd USING (datekey)
    GROUP BY dd.fulldate
)
SELECT fulldate, daily_revenue,
       sum(daily_revenue) OVER (ORDER BY fulldate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,2)
           AS cumulative_revenue
FROM d
