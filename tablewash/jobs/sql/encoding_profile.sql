-- Each city and category with its bytes.
-- uses: raw_cells
SELECT DISTINCT column_name, raw_value, lower(hex(raw_value)) AS utf8_hex
FROM raw_cells
WHERE column_name IN ('city', 'category')
