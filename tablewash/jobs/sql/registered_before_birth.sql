-- The customers whose ISO registration date precedes their birth.
-- uses: date_texts
SELECT customer_id, registration_date, birth_date
FROM raw_customers
JOIN date_texts ON date_text = registration_date
WHERE contains(date_text, '-') AND day < birth_date
