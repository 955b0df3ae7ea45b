-- Each line with the table that it is routed to.
SELECT if(quantity < 0, 'returns', 'order_items') AS destination, order_item_id, order_id,
       coalesce(product.product_id, -1) AS product_id, abs(quantity) AS quantity,
       if(quantity < 0, DATE '2026-08-19', NULL) AS return_date
FROM raw_order_items AS line
LEFT JOIN raw_products AS product ON product.product_id = line.product_id
