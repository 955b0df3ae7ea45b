-- Per product, its lines priced outside the fences of its category.
-- uses: unified_products category_quartiles
SELECT product_id, category,
       count(*) FILTER (unit_price_at_order < lower_fence) AS n_low,
       count(*) FILTER (unit_price_at_order > upper_fence) AS n_high,
       min(unit_price_at_order) AS min_price, max(unit_price_at_order) AS max_price
FROM raw_order_items
JOIN unified_products USING (product_id)
JOIN category_quartiles USING (category)
WHERE unit_price_at_order NOT BETWEEN lower_fence AND upper_fence
GROUP BY ALL
