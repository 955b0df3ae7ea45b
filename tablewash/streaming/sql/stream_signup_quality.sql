-- Sign-ups and their defects per hour and origin.
SELECT date_trunc('hour', signed_up_at) AS hour_start, origin,
       count(*) AS n_signups,
       count(*) FILTER (coalesce(trim(email, ' '), '') = '') AS n_email_missing,
       count(*) FILTER (len(regexp_extract_all(coalesce(phone, ''), '\d')) < 9) AS n_phone_unusable,
       count(*) FILTER (NOT regexp_full_match(postal_code, '\d\d-\d\d\d')) AS n_postal_invalid
FROM (SELECT DISTINCT * FROM customer_signups)
WHERE signed_up_at IS NOT NULL
GROUP BY ALL
