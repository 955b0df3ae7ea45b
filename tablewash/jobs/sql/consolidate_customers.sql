-- Each clean customer with the first usable phone, address and birth date: their own, or else a donor's.
-- uses: clean_customers repaired_contacts resolve_alias_chains
SELECT own.customer_id, n_donors, coalesce(by_phone.phone, own.phone) AS phone, phone_from,
       coalesce(by_address.city, own.city) AS city, coalesce(by_address.postal_code, own.postal_code) AS postal_code,
       address_from, by_birth.birth_date, birth_from
FROM clean_customers AS own
JOIN (
    SELECT owner, count(*) - 1 AS n_donors,
           arg_min(customer_id, turn) FILTER (regexp_full_match(phone, '\+48\d{9}')) AS phone_from,
           arg_min(customer_id, turn) FILTER (trim(city, ' ') <> '' AND postal_code <> 'do weryf') AS address_from,
           arg_min(customer_id, turn) FILTER (birth_date IS NOT NULL) AS birth_from
    FROM (
        SELECT *, coalesce(final_id, customer_id) AS owner,
               row_number() OVER (ORDER BY final_id IS NOT NULL, registration_date NULLS LAST, customer_id) AS turn
        FROM repaired_contacts
        LEFT JOIN resolve_alias_chains ON old_id = customer_id
        WHERE kind = 'account' AND (final_id IS NULL OR final_id IN (
            SELECT customer_id FROM clean_customers WHERE email LIKE '%@%' AND email <> 'brak@sklep.example'
        ))
    )
    GROUP BY owner
) ON owner = own.customer_id
LEFT JOIN repaired_contacts AS by_phone ON by_phone.kind = 'account' AND by_phone.customer_id = phone_from
LEFT JOIN repaired_contacts AS by_address ON by_address.kind = 'account' AND by_address.customer_id = address_from
LEFT JOIN repaired_contacts AS by_birth ON by_birth.kind = 'account' AND by_birth.customer_id = birth_from
