-- The orders that repeat an earlier one in customer, day and basket.
-- uses: date_texts
SELECT order_id, min(order_id) OVER (PARTITION BY customer_id, day, basket) AS kept_order_id, len(basket) AS n_lines
FROM (SELECT DISTINCT * FROM raw_orders WHERE customer_id IS NOT NULL)
JOIN date_texts ON date_text = order_date
JOIN (
    SELECT order_id, list_sort(list((product_id, quantity, unit_price_at_order, discount_pct))) AS basket
    FROM (SELECT DISTINCT * FROM raw_order_items)
    GROUP BY order_id
) USING (order_id)
QUALIFY order_id > kept_order_id
