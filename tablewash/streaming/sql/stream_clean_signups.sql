-- Each sign-up once, repaired.
-- uses: repaired_contacts
SELECT customer_id, email, phone, city, postal_code, origin, signed_up_at FROM repaired_contacts WHERE kind = 'signup'
