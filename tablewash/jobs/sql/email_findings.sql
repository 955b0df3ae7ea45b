-- The emails with at least one finding.
SELECT customer_id, email,
       NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS malformed,
       email <> lower(email) AS has_upper,
       email <> trim(lower(email), ' ') AS unnormalized,
       contains(email, '_dup@') AS is_alias
FROM raw_customers
WHERE malformed OR has_upper OR unnormalized OR is_alias
