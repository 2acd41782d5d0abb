-- Row counts of the three dimension tables as written.
SELECT 'user_info' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM user_info
UNION ALL
SELECT 'product_info', CAST(count(*) AS BIGINT) FROM product_info
UNION ALL
SELECT 'city_info', CAST(count(*) AS BIGINT) FROM city_info
