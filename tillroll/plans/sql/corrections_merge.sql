-- Lines after applying each row_id's latest valid correction (deletes remove, updates re-price).
WITH c AS (
    SELECT row_id, lower(trim(op)) AS op, sales, changed_at, correction_id
    FROM (SELECT DISTINCT * FROM line_corrections)
    WHERE lower(trim(op)) IN ('update', 'delete')
), e AS (
    SELECT DISTINCT ON (row_id) row_id, op, sales AS new_sales
    FROM c ORDER BY row_id, changed_at DESC, correction_id DESC
)
SELECT s.row_id, s.order_id, s.order_date, s.customer_id, s.product_id,
       CASE WHEN e.op = 'update' THEN
            CASE WHEN e.new_sales IS NULL OR e.new_sales IN ('', 'NA') THEN NULL
                 ELSE round(e.new_sales::DECIMAL(38,12), 2)::DECIMAL(18,2) END
            ELSE s.sales END AS sales,
       coalesce(e.op = 'update', false) AS corrected
FROM staging s LEFT JOIN e ON s.row_id = e.row_id
WHERE e.op IS NULL OR e.op <> 'delete'
