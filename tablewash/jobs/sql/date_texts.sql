-- Every order and registration date text that spells a real day, with that day.
SELECT date_text, day
FROM (
    SELECT date_text,
           CASE
               WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date_text, '%Y-%m-%d')
               WHEN regexp_full_match(date_text, '\d{2}\.\d{2}\.\d{4}') THEN try_strptime(date_text, '%d.%m.%Y')
               WHEN regexp_full_match(date_text, '\d{2}/\d{2}/\d{4}') THEN try_strptime(date_text, '%d/%m/%Y')
           END::DATE AS day
    FROM (SELECT order_date AS date_text FROM raw_orders UNION SELECT registration_date FROM raw_customers)
)
WHERE day >= DATE '0001-01-01'
