-- The first sign-up and the number of accounts of each email.
SELECT lower(trim(email, ' ')) AS email_key,
       first(customer_id ORDER BY signed_up_at NULLS LAST, customer_id) AS first_customer_id,
       first(signed_up_at ORDER BY signed_up_at NULLS LAST, customer_id) AS first_signed_up_at,
       count(DISTINCT customer_id) AS n_accounts
FROM customer_signups
WHERE email_key <> ''
GROUP BY ALL
