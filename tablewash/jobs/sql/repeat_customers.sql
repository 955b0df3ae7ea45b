-- The customer ids on several order rows.
SELECT customer_id, count(*) AS n_orders FROM raw_orders GROUP BY ALL HAVING n_orders > 1
