-- The products on several lines of one order.
SELECT order_id, product_id, count(*) AS n_lines
FROM raw_order_items
WHERE COLUMNS(['order_id', 'product_id']) IS NOT NULL
GROUP BY ALL
HAVING n_lines > 1
