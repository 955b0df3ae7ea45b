-- Each spelling of an order date with its shape and meaning.
-- uses: date_texts
SELECT order_date AS date_text,
       CASE regexp_replace(order_date, '\d', '9', 'g')
           WHEN '9999-99-99' THEN 'iso'
           WHEN '99.99.9999' THEN 'dotted'
           WHEN '99/99/9999' THEN 'slashed'
           ELSE 'other'
       END AS shape,
       day AS order_day,
       count(*) AS n_rows
FROM raw_orders
LEFT JOIN date_texts ON date_texts.date_text = order_date
WHERE order_date IS NOT NULL
GROUP BY order_date, day
