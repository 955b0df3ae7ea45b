-- Each customer that remains when accounts without an email are left alone, with its accounts and orders.
-- uses: ranked_accounts
SELECT survivor_id AS customer_id, email_key,
       count(DISTINCT account.customer_id) AS n_accounts, count(DISTINCT order_id) AS n_orders
FROM (
    SELECT customer_id, email_key,
           if(email_key <> '', first(customer_id) OVER (PARTITION BY email_key ORDER BY dup_rank), customer_id)
               AS survivor_id
    FROM ranked_accounts
) AS account
LEFT JOIN raw_orders ON raw_orders.customer_id = account.customer_id
GROUP BY survivor_id, email_key
