-- The orders that were not cancelled and have no payment method.
SELECT * REPLACE (NULL::VARCHAR AS payment_method)
FROM raw_orders
WHERE order_status <> 'Cancelled' AND coalesce(trim(payment_method, ' '), '') = ''
