-- The old and new ids of the email merge and of the alias merge.
-- uses: ranked_accounts
SELECT account.customer_id AS old_id,
       survivor.customer_id AS new_id,
       if(account.dup_rank > 1, 'email', 'alias') AS step
FROM ranked_accounts AS account
JOIN ranked_accounts AS survivor
    ON survivor.email_key = if(account.dup_rank > 1, account.email_key, replace(account.email_key, '_dup@', '@'))
WHERE survivor.dup_rank = 1 AND survivor.customer_id <> account.customer_id
