-- The lowest order of each customer and date text, with the number of its orders.
SELECT *, count(*) OVER same_day AS n_orders
FROM (SELECT DISTINCT * FROM raw_orders)
WINDOW same_day AS (PARTITION BY customer_id, order_date)
QUALIFY order_id = min(order_id) OVER same_day
