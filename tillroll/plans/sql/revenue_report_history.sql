-- Every past month-end's report, replayed from the rows known by then.
WITH months AS (
    SELECT unnest(generate_series(
        (SELECT date_trunc('month', min(ingested_at)) FROM order_lines),
        (SELECT date_trunc('month', greatest((SELECT max(ingested_at) FROM order_lines),
                                             (SELECT max(changed_at) FROM line_corrections)))),
        INTERVAL 1 MONTH))::DATE AS report_month
), lines AS (
    SELECT row_id, ingested_at, date_trunc('month', strptime(order_date, '%d/%m/%Y'))::DATE AS order_month,
           CASE WHEN sales IN ('', 'NA') THEN NULL ELSE round(sales::DECIMAL(38,12), 2)::DECIMAL(18,2) END AS sales
    FROM order_lines
), effective AS (
    SELECT DISTINCT ON (m.report_month, c.row_id) m.report_month, c.row_id, lower(trim(op)) AS op,
           CASE WHEN sales IN ('', 'NA') THEN NULL ELSE round(sales::DECIMAL(38,12), 2)::DECIMAL(18,2) END AS new_sales
    FROM months m JOIN line_corrections c ON c.changed_at < m.report_month + INTERVAL 1 MONTH
    WHERE lower(trim(op)) IN ('update', 'delete')
    ORDER BY m.report_month, c.row_id, changed_at DESC, correction_id DESC
)
SELECT m.report_month, l.order_month,
       sum(CASE WHEN e.op = 'update' THEN e.new_sales ELSE l.sales END)::DECIMAL(28,2) AS revenue, count(*)::BIGINT AS lines
FROM months m JOIN lines l ON l.ingested_at < m.report_month + INTERVAL 1 MONTH
LEFT JOIN effective e ON e.report_month = m.report_month AND e.row_id = l.row_id
WHERE e.op IS DISTINCT FROM 'delete'
GROUP BY m.report_month, l.order_month
