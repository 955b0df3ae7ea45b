-- The postal codes and order dates that the repairs give up although they have one plain reading.
-- uses: date_texts
SELECT 'raw_customers' AS table_name, customer_id AS row_id, 'postal_code' AS column_name, postal_code AS raw_value,
       regexp_replace(postal_code, '^\s*(\d\d).?(\d\d\d)\s*$', '\1-\2') AS suggestion
FROM raw_customers
WHERE regexp_full_match(postal_code, '\s*\d\d[ \p{Pd}]?\d\d\d\s*') AND suggestion <> postal_code
UNION
SELECT 'raw_orders', order_id, 'order_date', order_date,
       try_strptime(
           regexp_extract(order_date, '\S{10}'),
           ['%d.%m.%Y', '%d/%m/%Y', '%Y-%m-%d', '%Y/%m/%d']
       )::DATE::VARCHAR AS suggestion
FROM raw_orders
ANTI JOIN date_texts ON date_text = order_date
WHERE length(suggestion) = 10
  AND regexp_full_match(
      order_date,
      '\s*(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})([ T]\d\d:\d\d(:\d\d)?)?\s*'
  )
