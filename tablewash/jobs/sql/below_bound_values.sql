-- Amounts of zero or less, and negative stock.
-- uses: raw_cells
SELECT *
FROM (SELECT * REPLACE (try_cast(raw_value AS DECIMAL(12, 2)) AS raw_value) FROM raw_cells)
WHERE (column_name IN ('quantity', 'unit_price_at_order', 'unit_price', 'unit_cost') AND raw_value <= 0)
   OR (column_name = 'stock_quantity' AND raw_value < 0)
