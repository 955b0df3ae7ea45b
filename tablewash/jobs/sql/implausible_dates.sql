-- Births and launches outside their plausible ranges.
SELECT 'raw_customers' AS table_name, customer_id AS row_id, 'birth_date' AS column_name, birth_date AS raw_value,
       'too_early' AS problem
FROM raw_customers
WHERE year(birth_date) < 1900
UNION ALL
SELECT 'raw_products', product_id, 'launch_date', launch_date, if(year(launch_date) < 1990, 'too_early', 'future')
FROM raw_products
WHERE launch_date NOT BETWEEN '1990-01-01' AND '2026-08-19'
