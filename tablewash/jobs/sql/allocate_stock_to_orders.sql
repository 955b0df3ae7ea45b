-- The lines of open orders, each with the units that the earlier lines of its product leave for it.
-- uses: clean_order_items clean_orders clean_inventory
SELECT *, quantity - units_allocated AS units_short,
       bool_and(quantity = units_allocated) OVER (PARTITION BY order_id) AS order_covered
FROM (
    SELECT order_item_id, order_id, product_id, quantity,
           least(quantity, greatest(coalesce(stock, 0) + quantity - sum(quantity) OVER queue, 0))::INTEGER AS units_allocated
    FROM (SELECT DISTINCT * FROM clean_order_items WHERE quantity > 0)
    JOIN clean_orders USING (order_id)
    LEFT JOIN (
        SELECT product_id, sum(stock_quantity) AS stock FROM clean_inventory WHERE product_id <> -1 GROUP BY product_id
    ) USING (product_id)
    WHERE order_status = 'Processing'
    WINDOW queue AS (PARTITION BY product_id ORDER BY order_date NULLS LAST, order_id, order_item_id)
)
