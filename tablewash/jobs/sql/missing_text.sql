-- Blank names, and null or blank cities and product descriptions.
-- uses: raw_cells
SELECT table_name, row_id, column_name, if(raw_value IS NULL, 'null', 'blank') AS kind
FROM raw_cells
WHERE (column_name IN ('first_name', 'last_name') AND trim(raw_value, ' ') = '')
   OR (column_name IN ('city', 'product_name', 'category', 'brand') AND coalesce(trim(raw_value, ' '), '') = '')
