-- All priced lines, numbered from dearest to cheapest.
SELECT row_number() OVER (ORDER BY unit_price_at_order DESC, order_item_id) AS position,
       order_item_id, product_id, unit_price_at_order
FROM raw_order_items
WHERE unit_price_at_order IS NOT NULL
