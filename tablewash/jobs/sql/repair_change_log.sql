-- Every text that a repair changes, before and after.
-- uses: raw_cells repaired_contacts unified_products date_texts
SELECT DISTINCT table_name, row_id, column_name, raw_value AS old_value, new_value
FROM raw_cells
JOIN (
    SELECT customer_id AS row_id, unnest(['email', 'phone', 'city', 'postal_code']) AS column_name,
           unnest([email, phone, city, postal_code]) AS new_value
    FROM repaired_contacts
    WHERE kind = 'account'
    UNION ALL SELECT product_id, 'category', category FROM unified_products
    UNION ALL SELECT DISTINCT order_id, 'payment_method', NULL FROM raw_orders WHERE trim(payment_method, ' ') = ''
    UNION ALL
    SELECT DISTINCT order_id, 'order_date', day::VARCHAR FROM raw_orders JOIN date_texts ON date_text = order_date
) USING (row_id, column_name)
WHERE raw_value IS DISTINCT FROM new_value
