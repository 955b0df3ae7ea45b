-- Every phone with its digits and flags.
SELECT customer_id, phone,
       regexp_replace(phone, '\D', '', 'g') AS digits,
       length(digits) < 9 OR length(digits) > 15 AS bad_length,
       NOT regexp_full_match(phone, 'unknown|\+48\d{9}') AS nonstandard
FROM raw_customers
WHERE phone IS NOT NULL
