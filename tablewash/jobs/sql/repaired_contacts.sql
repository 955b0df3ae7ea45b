-- Every account and every sign-up once, with its contact data repaired.
SELECT people.* REPLACE (
           lower(trim(email, ' ')) AS email,
           CASE
               WHEN coalesce(phone, '') = '' THEN 'unknown'
               WHEN len(regexp_extract_all(phone, '\d')) < 9 THEN phone
               ELSE '+48' || array_to_string(regexp_extract_all(phone, '\d')[-9:], '')
           END AS phone,
           coalesce(canonical, city) AS city,
           if(NOT regexp_full_match(postal_code, '\d\d-\d\d\d'), 'do weryf', postal_code) AS postal_code
       )
FROM (
    SELECT 'account' AS kind, * FROM raw_customers
    UNION BY NAME
    SELECT 'signup' AS kind, * FROM customer_signups
) AS people
LEFT JOIN city_mapping ON variant = lower(city)
