-- Per product, the lines priced at 0.8 to 1.25 times a power of ten times the catalogue price.
SELECT product_id, unit_price, shift::INTEGER AS shift, count(DISTINCT order_item_id) AS n_lines,
       if(n_lines / sum(n_lines) OVER (PARTITION BY product_id) > 0.5, 'catalogue', 'lines') AS suspect
FROM raw_order_items
JOIN raw_products USING (product_id)
LEFT JOIN range(-12, 13) AS powers (shift)
    ON round(unit_price_at_order / unit_price / 10 ** shift, 9) BETWEEN 0.8 AND 1.25
WHERE unit_price_at_order > 0 AND unit_price > 0
GROUP BY product_id, unit_price, powers.shift
QUALIFY powers.shift <> 0
