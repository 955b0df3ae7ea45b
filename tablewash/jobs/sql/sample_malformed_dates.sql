-- The first twenty orders with a non-ISO date, before and after the date repair.
-- uses: date_texts
SELECT stage, order_id, order_date
FROM (
    SELECT DISTINCT unnest(if(day IS NULL, ['before', 'after'], ['before'])) AS stage, order_id, order_date
    FROM raw_orders
    LEFT JOIN date_texts ON date_text = order_date
    WHERE NOT regexp_full_match(order_date, '\d{4}-\d\d-\d\d')
)
QUALIFY row_number() OVER (PARTITION BY stage ORDER BY order_id) <= 20
