-- Each month's revenue: as reported, and after repeats, deletes and updates.
WITH e AS (
    SELECT DISTINCT ON (row_id) row_id, lower(trim(op)) AS op,
           coalesce(CASE WHEN sales IN ('', 'NA') THEN NULL ELSE round(sales::DECIMAL(38,12), 2)::DECIMAL(18,2) END, 0) AS new_sales
    FROM line_corrections WHERE lower(trim(op)) IN ('update', 'delete')
    ORDER BY row_id, changed_at DESC, correction_id DESC
), numbered AS (
    SELECT row_id, order_date, coalesce(sales, 0) AS sales, row_number() OVER (PARTITION BY row_id) AS copy FROM staging
)
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS monthofyear,
       sum(n.sales)::DECIMAL(28,2) AS reported_revenue,
       coalesce(-sum(n.sales) FILTER (copy > 1), 0)::DECIMAL(28,2) AS repeats,
       coalesce(-sum(n.sales) FILTER (copy = 1 AND op = 'delete'), 0)::DECIMAL(28,2) AS deletes,
       coalesce(sum(new_sales - n.sales) FILTER (copy = 1 AND op = 'update'), 0)::DECIMAL(28,2) AS updates,
       coalesce(sum(CASE WHEN op = 'update' THEN new_sales ELSE n.sales END)
                FILTER (copy = 1 AND op IS DISTINCT FROM 'delete'), 0)::DECIMAL(28,2) AS final_revenue
FROM numbered n LEFT JOIN e USING (row_id)
GROUP BY ALL
