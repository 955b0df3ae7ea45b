-- Each account's rank among the accounts of its email.
-- uses: ranked_accounts
SELECT customer_id, email_key, dup_rank, count(*) OVER (PARTITION BY email_key) AS group_size
FROM ranked_accounts
