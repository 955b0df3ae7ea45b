-- The earlier returns followed by those not booked yet.
SELECT * FROM earlier_returns
UNION ALL
SELECT (SELECT coalesce(max(return_id), 0) FROM earlier_returns) + row_number() OVER (ORDER BY order_item_id),
       order_item_id, -quantity, DATE '2026-08-19'
FROM (SELECT DISTINCT order_item_id, quantity FROM raw_order_items WHERE quantity < 0)
ANTI JOIN earlier_returns USING (order_item_id)
