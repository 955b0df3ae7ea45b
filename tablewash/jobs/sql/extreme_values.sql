-- The first hundred entries of each list of extremes.
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY sort_key, row_id))::INTEGER AS position,
       row_id, number_value, date_value
FROM (
    SELECT 'largest_quantity' AS list_name, order_item_id AS row_id, quantity::DECIMAL(12, 2) AS number_value,
           NULL::DATE AS date_value, -number_value::DOUBLE AS sort_key
    FROM raw_order_items
    UNION SELECT 'dearest_line', order_item_id, unit_price_at_order, NULL, -unit_price_at_order FROM raw_order_items
    UNION SELECT 'dearest_product', product_id, unit_price, NULL, -unit_price FROM raw_products
    UNION SELECT 'first_launch', product_id, NULL, launch_date, epoch(launch_date) FROM raw_products
    UNION SELECT 'last_launch', product_id, NULL, launch_date, -epoch(launch_date) FROM raw_products
)
WHERE sort_key IS NOT NULL
QUALIFY position <= 100
