-- The lines that belong to no removed order, with unknown products pointed at the placeholder.
-- uses: merged_orders
SELECT line.* REPLACE (coalesce(product.product_id, -1) AS product_id)
FROM raw_order_items AS line
LEFT JOIN raw_products AS product ON product.product_id = line.product_id
ANTI JOIN merged_orders AS o ON o.order_id = line.order_id AND o.order_id <> o.kept_id
