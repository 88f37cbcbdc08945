-- Customers per RFM label (scores as computed).
WITH m AS (
    SELECT f.customerkey, max(d.fulldate) AS last_purchase, count(*)::BIGINT AS frequency,
           sum(f.totalsales)::DECIMAL(28,2) AS monetary,
           datediff('day', max(d.fulldate), DATE '2023-01-01')::INTEGER AS recency_days
    FROM factsales f JOIN dimdate d USING (datekey)
    GROUP BY f.customerkey
), s AS (
    SELECT *,
           ntile(4) OVER (ORDER BY recency_days ASC, customerkey)::INTEGER AS r_score,
           ntile(4) OVER (ORDER BY frequency DESC, customerkey)::INTEGER AS f_score,
           ntile(4) OVER (ORDER BY monetary DESC NULLS LAST, customerkey)::INTEGER AS m_score
    FROM m
), l AS (
    SELECT *, coalesce(r_score, 1) AS r, coalesce(f_score, 1) AS f, coalesce(m_score, 1) AS m FROM s
)
SELECT CASE WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Champions'
                 WHEN r >= 3 AND f >= 2 THEN 'Loyal Customers'
                 WHEN r >= 3 THEN 'Potential Loyalists'
                 WHEN f >= 3 THEN 'At Risk'
                 ELSE 'Lost / Inactive' END AS segment, count(*)::BIGINT AS customer_count FROM l GROUP BY 1
