-- The lines of each order and of each product.
SELECT key_column, key_value, count(*) AS n_lines
FROM raw_order_items UNPIVOT (key_value FOR key_column IN (order_id, product_id))
GROUP BY ALL
