-- The star schema built from the landed order lines, in DuckDB SQL: typed staging lines,
-- first-seen dimensions keyed 1..n in id order (NULL member last) and the keyed fact.
staging AS (
    SELECT row_id, order_id,
           strptime(order_date, '%d/%m/%Y')::DATE AS order_date,
           customer_id, customer_name, segment, region, state, city,
           product_id, product_name, category, sub_category,
           CASE WHEN sales IS NULL OR sales IN ('', 'NA') THEN NULL
                ELSE round(sales::DECIMAL(38,12), 2)::DECIMAL(18,2) END AS sales
    FROM order_lines
),
dimdate AS (
    SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS datekey, d AS fulldate,
           year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
           month(d)::INTEGER AS monthofyear, strftime(d, '%B') AS monthname,
           strftime(d, '%A') AS dayofweek, isodow(d) >= 6 AS isweekend
    FROM (SELECT DISTINCT order_date AS d FROM staging)
),
first_customer AS (
    SELECT DISTINCT ON (customer_id) customer_id AS customerid, customer_name AS customername,
           segment, region, state, city
    FROM staging ORDER BY customer_id, row_id
),
dimcustomer AS (
    SELECT row_number() OVER (ORDER BY customerid NULLS LAST)::BIGINT AS customerkey, *
    FROM first_customer
),
first_product AS (
    SELECT DISTINCT ON (product_id) product_id AS productid, product_name AS productname,
           category, sub_category AS subcategory
    FROM staging ORDER BY product_id, row_id
),
dimproduct AS (
    SELECT row_number() OVER (ORDER BY productid NULLS LAST)::BIGINT AS productkey, *
    FROM first_product
),
factsales AS (
    SELECT (year(s.order_date) * 10000 + month(s.order_date) * 100 + day(s.order_date))::INTEGER AS datekey,
           c.customerkey, p.productkey, s.order_id AS orderid, s.sales AS totalsales,
           NULL::DECIMAL(18,2) AS totalprofit
    FROM staging s
    LEFT JOIN dimcustomer c ON s.customer_id IS NOT DISTINCT FROM c.customerid
    LEFT JOIN dimproduct p ON s.product_id IS NOT DISTINCT FROM p.productid
)
