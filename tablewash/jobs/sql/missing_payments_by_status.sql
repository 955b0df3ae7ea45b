-- The orders without a payment method per status.
SELECT order_status, count(*) AS n_orders
FROM raw_orders
WHERE coalesce(trim(payment_method, ' '), '') = ''
GROUP BY ALL
