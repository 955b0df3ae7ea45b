-- The lines without a product in the catalogue.
SELECT * FROM raw_order_items ANTI JOIN raw_products USING (product_id)
