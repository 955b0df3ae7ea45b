-- The postal codes without the national shape.
SELECT customer_id, postal_code FROM raw_customers WHERE NOT regexp_full_match(postal_code, '\d\d-\d\d\d')
