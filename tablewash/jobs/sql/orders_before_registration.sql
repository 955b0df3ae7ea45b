-- The orders dated before their account's registration.
-- uses: date_texts
SELECT DISTINCT order_id, customer_id, ordered.day AS order_day, registered.day AS registration_day
FROM raw_orders
JOIN raw_customers USING (customer_id)
JOIN date_texts AS ordered ON ordered.date_text = order_date
JOIN date_texts AS registered ON registered.date_text = registration_date
WHERE ordered.day < registered.day
