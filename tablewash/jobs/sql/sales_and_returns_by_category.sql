-- Sold and returned lines and units per clean category.
-- uses: kept_lines clean_products
SELECT category,
       count(*) FILTER (coalesce(quantity, 0) >= 0) AS n_sold_lines,
       sum(greatest(quantity, 0))::BIGINT AS units_sold,
       count(*) FILTER (quantity < 0) AS n_returned_lines,
       -sum(least(quantity, 0))::BIGINT AS units_returned
FROM kept_lines
JOIN clean_products USING (product_id)
GROUP BY category
