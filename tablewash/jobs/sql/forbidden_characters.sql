-- Each name and phone once per character rule that it breaks.
-- uses: raw_cells
SELECT row_id AS customer_id, column_name, rule, raw_value
FROM raw_cells
JOIN (
    SELECT unnest(column_names) AS column_name, rule, forbidden
    FROM (
        VALUES (['first_name', 'last_name'], 'digit', '\d'),
               (['first_name', 'last_name'], 'outside_alphabet', '[^A-Za-zĄĆĘŁŃÓŚŹŻąćęłńóśźżÀ-ÿ'' -]'),
               (['phone'], 'letter', '[A-Za-z]')
    ) AS rules (column_names, rule, forbidden)
) USING (column_name)
WHERE regexp_matches(raw_value, forbidden)
