-- Load audit: rows of staging and of each star table.
SELECT 'staging' AS table_name, count(*)::BIGINT AS row_count FROM staging
UNION ALL SELECT 'dimdate', count(*) FROM dimdate
UNION ALL SELECT 'dimcustomer', count(*) FROM dimcustomer
UNION ALL SELECT 'dimproduct', count(*) FROM dimproduct
UNION ALL SELECT 'factsales', count(*) FROM factsales
