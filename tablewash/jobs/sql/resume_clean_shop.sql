-- The order lines and returns of an uninterrupted run, which a restarted one must equal.
-- uses: clean_order_items split_returns
SELECT 'order_items' AS table_name, order_item_id, product_id, quantity, NULL AS return_id, NULL AS return_date
FROM clean_order_items
UNION ALL
SELECT 'returns', order_item_id, NULL, quantity_returned, return_id, return_date FROM split_returns
