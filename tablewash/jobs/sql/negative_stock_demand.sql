-- Stock and sales of each product that has a negative stock level.
SELECT product_id,
       -(sum(stock_quantity) FILTER (stock_quantity < 0))::BIGINT AS units_short,
       coalesce(sum(stock_quantity) FILTER (stock_quantity > 0), 0)::BIGINT AS units_on_hand,
       (
           SELECT coalesce(sum(quantity), 0)::BIGINT
           FROM raw_order_items AS line
           WHERE line.product_id = stock.product_id AND quantity > 0
       ) AS units_ordered,
       product_id IN (SELECT product_id FROM raw_products) AS in_catalogue
FROM raw_inventory AS stock
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING min(stock_quantity) < 0
