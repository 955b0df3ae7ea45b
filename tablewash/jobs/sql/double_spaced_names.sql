-- The product names with two adjacent spaces.
SELECT product_id, product_name FROM raw_products WHERE contains(product_name, '  ')
