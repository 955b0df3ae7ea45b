-- Missing emails, missing phones and totals of zero or less.
SELECT 'email_missing' AS rule, count(*) - count(nullif(trim(email, ' '), '')) AS n_violations, count(*) AS n_rows
FROM raw_customers
UNION ALL SELECT 'phone_missing', count(*) - count(nullif(phone, '')), count(*) FROM raw_customers
UNION ALL SELECT 'total_not_positive', count(*) FILTER (total_amount <= 0), count(*) FROM raw_orders
