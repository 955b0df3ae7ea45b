-- The distinct values of the descriptive columns.
-- uses: raw_cells
SELECT DISTINCT table_name, column_name, raw_value
FROM raw_cells
WHERE column_name IN (
    'first_name', 'last_name', 'phone', 'city', 'registration_date', 'marketing_channel', 'loyalty_member',
    'order_date', 'order_status', 'payment_method', 'shipping_cost', 'total_amount', 'discount_pct',
    'product_name', 'category', 'brand'
)
