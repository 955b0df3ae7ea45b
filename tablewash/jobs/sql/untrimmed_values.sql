-- The texts that start or end with a space.
-- uses: raw_cells
SELECT *
FROM raw_cells
WHERE regexp_matches(raw_value, '^ | $')
  AND column_name IN (
      'first_name', 'last_name', 'email', 'postal_code', 'product_name', 'category', 'brand', 'warehouse_location'
  )
