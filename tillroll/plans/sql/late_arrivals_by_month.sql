-- Lines, late lines (over 7 days after the order date) and the largest delay per order month.
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS monthofyear, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE ingested_at > order_date::TIMESTAMP + INTERVAL 7 DAY)::BIGINT AS late_lines,
       max(datediff('day', order_date, ingested_at::DATE))::INTEGER AS max_delay_days
FROM (SELECT strptime(order_date, '%d/%m/%Y')::DATE AS order_date, ingested_at FROM order_lines)
GROUP BY 1, 2
