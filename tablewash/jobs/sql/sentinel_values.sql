-- The contact fields that hold a placeholder once repaired.
SELECT customer_id, 'phone' AS column_name, 'unknown' AS sentinel, phone AS raw_value
FROM raw_customers
WHERE coalesce(phone, '') IN ('', 'unknown')
UNION ALL
SELECT customer_id, 'postal_code', 'do weryf', postal_code
FROM raw_customers
WHERE NOT regexp_full_match(postal_code, '\d\d-\d\d\d')
