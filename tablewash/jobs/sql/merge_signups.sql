-- Each sign-up with the account that it belongs to.
-- uses: ranked_accounts
SELECT customer_id, origin,
       CASE
           WHEN id_exists THEN 'id_exists'
           WHEN holder_id IS NOT NULL THEN 'matched'
           WHEN email_key IS NULL OR first_id = customer_id THEN 'inserted'
           ELSE 'batch_duplicate'
       END AS action,
       CASE action WHEN 'matched' THEN holder_id WHEN 'batch_duplicate' THEN first_id ELSE customer_id END AS target_id
FROM (
    SELECT signup.*, holder.customer_id AS holder_id,
           first(signup.customer_id) OVER (
               PARTITION BY signup.email_key, id_exists ORDER BY signed_up_at NULLS LAST, signup.customer_id
           ) AS first_id
    FROM (
        SELECT DISTINCT customer_id, origin, signed_up_at, nullif(lower(trim(email, ' ')), '') AS email_key,
               customer_id IN (SELECT customer_id FROM raw_customers) AS id_exists
        FROM customer_signups
    ) AS signup
    LEFT JOIN ranked_accounts AS holder ON holder.dup_rank = 1 AND holder.email_key = signup.email_key
)
