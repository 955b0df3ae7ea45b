-- The ids that occur on several rows of their table.
SELECT table_name, row_id, count(*) AS n_rows
FROM (
    SELECT 'raw_customers' AS table_name, customer_id AS row_id FROM raw_customers
    UNION ALL SELECT 'raw_orders', order_id FROM raw_orders
    UNION ALL SELECT 'raw_order_items', order_item_id FROM raw_order_items
    UNION ALL SELECT 'raw_products', product_id FROM raw_products
)
GROUP BY ALL
HAVING n_rows > 1
