-- The inventory without negative stock and padding.
SELECT * REPLACE (
           if(stock_quantity < 0, 0, stock_quantity) AS stock_quantity,
           trim(warehouse_location, ' ') AS warehouse_location
       )
FROM raw_inventory
