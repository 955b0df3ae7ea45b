-- Each filled label value with the commonest spelling of its group.
SELECT table_name, column_name, raw_value,
       first(spelling) OVER (PARTITION BY column_name, lower(spelling) ORDER BY n_spelled DESC, spelling) AS canonical,
       n_rows
FROM (
    SELECT table_name, column_name, raw_value, trim(raw_value, ' ') AS spelling, count(*) AS n_rows,
           sum(n_rows) OVER (PARTITION BY column_name, trim(raw_value, ' ')) AS n_spelled
    FROM (
        SELECT 'raw_customers' AS table_name, marketing_channel FROM raw_customers
        UNION ALL BY NAME
        SELECT 'raw_orders' AS table_name, marketing_channel, order_status, payment_method FROM raw_orders
        UNION ALL BY NAME
        SELECT 'raw_products' AS table_name, brand FROM raw_products
        UNION ALL BY NAME
        SELECT 'raw_inventory' AS table_name, warehouse_location FROM raw_inventory
    ) UNPIVOT (raw_value FOR column_name IN (marketing_channel, order_status, payment_method, brand, warehouse_location))
    WHERE trim(raw_value, ' ') <> ''
    GROUP BY table_name, column_name, raw_value
)
