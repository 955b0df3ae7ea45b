-- The rows read and written for each output of the cleaning job.
-- uses: clean_customers clean_orders clean_order_items split_returns clean_products clean_inventory
-- uses: customers_without_orders
SELECT 'customers' AS table_name, (SELECT count(*) FROM raw_customers) AS rows_read, count(*) AS rows_written
FROM clean_customers
UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders), count(*) FROM clean_orders
UNION ALL SELECT 'order_items', (SELECT count(*) FROM raw_order_items), count(*) FROM clean_order_items
UNION ALL SELECT 'returns', 0, count(*) FROM split_returns
UNION ALL SELECT 'products', (SELECT count(*) FROM raw_products), count(*) FROM clean_products
UNION ALL SELECT 'inventory', (SELECT count(*) FROM raw_inventory), count(*) FROM clean_inventory
UNION ALL SELECT 'customers_without_orders', 0, count(*) FROM customers_without_orders
