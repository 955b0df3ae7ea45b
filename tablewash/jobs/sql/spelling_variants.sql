-- The normalized texts with several spellings.
-- uses: raw_cells
SELECT column_name, lower(trim(raw_value, ' ')) AS normalized, count(DISTINCT raw_value) AS n_spellings
FROM raw_cells
WHERE column_name IN ('first_name', 'email', 'product_name', 'category', 'brand')
GROUP BY ALL
HAVING n_spellings > 1
