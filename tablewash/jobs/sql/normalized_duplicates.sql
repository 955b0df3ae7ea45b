-- The normalized emails and product names on several rows.
-- uses: raw_cells
SELECT column_name, lower(trim(raw_value, ' ')) AS normalized, count(raw_value) AS n_rows
FROM raw_cells
WHERE column_name IN ('email', 'product_name')
GROUP BY ALL
HAVING n_rows > 1
