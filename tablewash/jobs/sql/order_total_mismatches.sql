-- The orders whose total is more than a cent per line away from their lines plus shipping.
SELECT DISTINCT order_id, n_lines, total_amount, round(lines_value + shipping_cost, 2) AS expected_amount
FROM raw_orders
JOIN (
    SELECT order_id, count(*) AS n_lines, sum(line_value) AS lines_value
    FROM (
        SELECT DISTINCT order_id, order_item_id,
               unit_price_at_order::DECIMAL(38, 2) * abs(quantity::BIGINT) * (100 - discount_pct::BIGINT) * 0.01
                   AS line_value
        FROM raw_order_items
    )
    GROUP BY order_id
    HAVING count(line_value) = n_lines
) USING (order_id)
WHERE abs(total_amount - expected_amount) * 100 > n_lines
