-- The products priced outside the fences of their category.
-- uses: unified_products category_quartiles
SELECT product_id, product_name, category, unit_price
FROM unified_products
JOIN category_quartiles USING (category)
WHERE unit_price NOT BETWEEN lower_fence AND upper_fence
