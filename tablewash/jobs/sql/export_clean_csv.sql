-- The clean products, which the exported ones must equal.
-- uses: clean_products
SELECT * FROM clean_products
