-- Each account once, with its normalized email and its rank by seniority among the accounts of that email.
SELECT *,
       row_number() OVER (PARTITION BY email_key ORDER BY registration_date NULLS LAST, customer_id) AS dup_rank
FROM (SELECT DISTINCT *, lower(trim(email, ' ')) AS email_key FROM raw_customers)
