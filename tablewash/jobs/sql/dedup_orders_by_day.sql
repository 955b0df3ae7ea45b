-- The first order of each customer and day, with what is removed in its favour.
-- uses: date_texts
SELECT min(order_id) AS order_id, customer_id, day AS order_day, count(*) - 1 AS n_orders_removed,
       (sum(n_lines) - arg_min(n_lines, order_id))::BIGINT AS n_lines_removed
FROM (
    SELECT DISTINCT order_id, customer_id, day, if(customer_id IS NULL OR day IS NULL, order_id, NULL) AS alone,
           (SELECT count(*) FROM raw_order_items AS line WHERE line.order_id = o.order_id) AS n_lines
    FROM raw_orders AS o
    LEFT JOIN date_texts ON date_text = order_date
)
GROUP BY customer_id, day, alone
