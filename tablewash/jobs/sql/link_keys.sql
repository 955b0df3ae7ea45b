-- For each stage and link, the keys of all child rows and of all parent rows.
-- uses: clean_customers clean_orders clean_order_items clean_products clean_inventory
SELECT 'raw' AS stage, 'orders_customers' AS link, true AS is_child, customer_id AS id FROM raw_orders
UNION ALL SELECT 'raw', 'orders_customers', false, customer_id FROM raw_customers
UNION ALL SELECT 'raw', 'order_items_orders', true, order_id FROM raw_order_items
UNION ALL SELECT 'raw', 'order_items_orders', false, order_id FROM raw_orders
UNION ALL SELECT 'raw', 'order_items_products', true, product_id FROM raw_order_items
UNION ALL SELECT 'raw', 'order_items_products', false, product_id FROM raw_products
UNION ALL SELECT 'raw', 'inventory_products', true, product_id FROM raw_inventory
UNION ALL SELECT 'raw', 'inventory_products', false, product_id FROM raw_products
UNION ALL SELECT 'clean', 'orders_customers', true, customer_id FROM clean_orders
UNION ALL SELECT 'clean', 'orders_customers', false, customer_id FROM clean_customers
UNION ALL SELECT 'clean', 'order_items_orders', true, order_id FROM clean_order_items
UNION ALL SELECT 'clean', 'order_items_orders', false, order_id FROM clean_orders
UNION ALL SELECT 'clean', 'order_items_products', true, product_id FROM clean_order_items
UNION ALL SELECT 'clean', 'order_items_products', false, product_id FROM clean_products
UNION ALL SELECT 'clean', 'inventory_products', true, product_id FROM clean_inventory
UNION ALL SELECT 'clean', 'inventory_products', false, product_id FROM clean_products
