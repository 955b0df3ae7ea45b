-- Every cell of the five raw tables as text, with the first column of its row.
SELECT 'raw_customers' AS table_name, *
FROM (SELECT customer_id AS row_id, COLUMNS(*)::VARCHAR FROM raw_customers)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'raw_orders', *
FROM (SELECT order_id AS row_id, COLUMNS(*)::VARCHAR FROM raw_orders)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'raw_order_items', *
FROM (SELECT order_item_id AS row_id, COLUMNS(*)::VARCHAR FROM raw_order_items)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'raw_products', *
FROM (SELECT product_id AS row_id, COLUMNS(*)::VARCHAR FROM raw_products)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'raw_inventory', *
FROM (SELECT product_id AS row_id, COLUMNS(*)::VARCHAR FROM raw_inventory)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
