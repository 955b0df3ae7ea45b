-- The distinct prices of each category.
-- uses: unified_products
SELECT DISTINCT category, unit_price FROM unified_products
