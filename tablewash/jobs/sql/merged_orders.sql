-- Each order once under its merged customer, with the id of the order that stays for its customer and date text.
-- uses: customer_id_map
SELECT *, min(order_id) OVER (PARTITION BY customer_id, order_date) AS kept_id
FROM (
    SELECT DISTINCT o.* REPLACE (coalesce(by_alias.new_id, by_email.new_id, o.customer_id) AS customer_id)
    FROM raw_orders AS o
    LEFT JOIN customer_id_map AS by_email ON by_email.step = 'email' AND by_email.old_id = o.customer_id
    LEFT JOIN customer_id_map AS by_alias
        ON by_alias.step = 'alias' AND by_alias.old_id = coalesce(by_email.new_id, o.customer_id)
)
