-- Every record left for a person to verify, once per reason.
-- uses: clean_customers clean_orders clean_products price_outliers
SELECT 'customers' AS table_name, customer_id AS row_id, 'postal_code' AS reason
FROM clean_customers
WHERE postal_code = 'do weryf'
UNION
SELECT 'customers', customer_id, 'phone' FROM clean_customers WHERE NOT regexp_full_match(phone, 'unknown|\+48\d{9}')
UNION
SELECT 'customers', customer_id, 'alias' FROM clean_customers WHERE contains(email, '_dup@')
UNION
SELECT 'orders', order_id, 'payment' FROM clean_orders WHERE order_status <> 'Cancelled' AND payment_method IS NULL
UNION
SELECT 'orders', order_id, 'date' FROM clean_orders WHERE order_date IS NULL
UNION
SELECT 'orders', order_id, 'customer' FROM clean_orders ANTI JOIN clean_customers USING (customer_id)
UNION
SELECT 'products', product_id, 'price' FROM clean_products WHERE needs_review
UNION
SELECT 'products', product_id, 'price_outlier' FROM price_outliers
UNION
SELECT 'inventory', product_id, 'negative_stock' FROM raw_inventory WHERE stock_quantity < 0
