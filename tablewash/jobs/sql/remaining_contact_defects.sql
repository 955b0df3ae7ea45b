-- The names, emails and phones of clean customers that still fail an audit.
-- uses: clean_customers
SELECT customer_id, column_name, defect, clean_value
FROM clean_customers UNPIVOT (clean_value FOR column_name IN (first_name, last_name, email, phone))
JOIN (
    SELECT unnest(column_names) AS column_name, defect, pattern, must_match
    FROM (
        VALUES (['first_name', 'last_name'], 'outside_alphabet', '[^A-Za-zĄĆĘŁŃÓŚŹŻąćęłńóśźżÀ-ÿ'' -]', false),
               (['email'], 'malformed', '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$', true),
               (['email'], 'alias', '_dup@', false),
               (['phone'], 'letter', '^(unknown|[^A-Za-z]*)$', true),
               (['phone'], 'digit_count', '^(unknown|(\D*\d){9,15}\D*)$', true),
               (['phone'], 'nonstandard', '^(unknown|\+48\d{9})$', true)
    ) AS audits (column_names, defect, pattern, must_match)
) USING (column_name)
WHERE regexp_matches(clean_value, pattern) <> must_match
