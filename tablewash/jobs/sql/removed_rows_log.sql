-- Every id that cleaning removes, with the reason and its replacement.
-- uses: clean_customers customer_id_map merged_orders clean_order_items split_returns
SELECT 'customers' AS table_name, customer_id AS row_id,
       CASE step WHEN 'email' THEN 'same_email' WHEN 'alias' THEN 'alias' ELSE 'null_email' END AS reason,
       new_id AS kept_id
FROM (SELECT customer_id FROM raw_customers EXCEPT SELECT customer_id FROM clean_customers)
LEFT JOIN customer_id_map ON old_id = customer_id
UNION ALL
SELECT 'orders', order_id, 'same_day', kept_id FROM merged_orders WHERE order_id <> kept_id
UNION ALL
SELECT 'order_items', order_item_id,
       if(order_item_id IN (SELECT order_item_id FROM split_returns), 'return', 'order_removed'), NULL
FROM (SELECT order_item_id FROM raw_order_items EXCEPT SELECT order_item_id FROM clean_order_items)
