-- The customers and date texts on several order rows.
SELECT customer_id, order_date, count(*) AS n_rows FROM raw_orders GROUP BY ALL HAVING n_rows > 1
