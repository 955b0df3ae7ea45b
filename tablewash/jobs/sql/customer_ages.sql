-- Each customer's completed years on the run date.
SELECT customer_id, birth_date, date_part('year', age(DATE '2026-08-19', birth_date))::INTEGER AS age
FROM raw_customers
WHERE birth_date IS NOT NULL
