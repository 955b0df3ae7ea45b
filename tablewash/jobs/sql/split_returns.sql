-- The kept lines that are returns, numbered.
-- uses: kept_lines
SELECT row_number() OVER (ORDER BY order_item_id) AS return_id, order_item_id,
       -quantity AS quantity_returned, DATE '2026-08-19' AS return_date
FROM kept_lines
WHERE quantity < 0
