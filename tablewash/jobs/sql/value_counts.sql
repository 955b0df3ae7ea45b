-- How often each city, discount, category, brand and active flag occurs.
-- uses: raw_cells
SELECT column_name, raw_value, count(*) AS n_rows
FROM raw_cells
WHERE column_name IN ('city', 'discount_pct', 'category', 'brand', 'is_active')
GROUP BY ALL
