-- The loyalty members without an email.
SELECT * FROM raw_customers WHERE loyalty_member AND coalesce(trim(email, ' '), '') = ''
