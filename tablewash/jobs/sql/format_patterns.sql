-- The shapes of phones, postal codes and date texts.
-- uses: raw_cells
SELECT column_name, regexp_replace(regexp_replace(raw_value, '[[:alpha:]]', 'a', 'g'), '\d', '9', 'g') AS pattern,
       count(*) AS n_rows, count(DISTINCT raw_value) AS n_values, min(raw_value) AS example
FROM raw_cells
WHERE column_name IN ('phone', 'postal_code', 'registration_date', 'order_date') AND raw_value IS NOT NULL
GROUP BY ALL
