-- Orders and their value per month, before and after cleaning.
-- uses: clean_orders date_texts
SELECT date_trunc('month', day)::DATE AS order_month,
       count(*) FILTER (NOT clean) AS n_before,
       coalesce(sum(total_amount) FILTER (NOT clean), 0)::DECIMAL(22, 2) AS amount_before,
       count(*) FILTER (clean) AS n_after,
       coalesce(sum(total_amount) FILTER (clean), 0)::DECIMAL(22, 2) AS amount_after
FROM (
    SELECT false AS clean, day, total_amount FROM raw_orders LEFT JOIN date_texts ON date_text = order_date
    UNION ALL
    SELECT true, order_date, total_amount FROM clean_orders
)
GROUP BY ALL
