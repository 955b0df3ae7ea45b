-- The nulls in required columns. A table's own id is never null, so it can be checked along.
-- uses: raw_cells
SELECT table_name, row_id, column_name
FROM raw_cells
WHERE raw_value IS NULL
  AND table_name <> 'raw_inventory'
  AND column_name IN (
      'first_name', 'last_name', 'customer_id', 'order_date', 'payment_method', 'order_id', 'product_id',
      'quantity', 'unit_price_at_order', 'unit_price', 'unit_cost', 'launch_date', 'is_active'
  )
