-- The number of findings of each row audit.
-- uses: duplicate_ids null_values missing_text untrimmed_values double_spaced_names forbidden_characters
-- uses: email_findings phone_findings invalid_postal_codes non_iso_dates below_bound_values implausible_dates
-- uses: underage_customers loyalty_without_email orders_without_payment registered_before_birth
-- uses: unexplained_zero_prices orphan_order_items
SELECT 'duplicate_ids' AS audit_name, count(*) AS n_findings FROM duplicate_ids
UNION ALL SELECT 'null_values', count(*) FROM null_values
UNION ALL SELECT 'missing_text', count(*) FROM missing_text
UNION ALL SELECT 'untrimmed_values', count(*) FROM untrimmed_values
UNION ALL SELECT 'double_spaced_names', count(*) FROM double_spaced_names
UNION ALL SELECT 'forbidden_characters', count(*) FROM forbidden_characters
UNION ALL SELECT 'email_findings', count(*) FROM email_findings
UNION ALL SELECT 'phone_findings', count(*) FROM phone_findings WHERE bad_length OR nonstandard
UNION ALL SELECT 'invalid_postal_codes', count(*) FROM invalid_postal_codes
UNION ALL SELECT 'non_iso_dates', count(*) FROM non_iso_dates
UNION ALL SELECT 'below_bound_values', count(*) FROM below_bound_values
UNION ALL SELECT 'implausible_dates', count(*) FROM implausible_dates
UNION ALL SELECT 'underage_customers', count(*) FROM underage_customers
UNION ALL SELECT 'loyalty_without_email', count(*) FROM loyalty_without_email
UNION ALL SELECT 'orders_without_payment', count(*) FROM orders_without_payment
UNION ALL SELECT 'registered_before_birth', count(*) FROM registered_before_birth
UNION ALL SELECT 'unexplained_zero_prices', count(*) FROM unexplained_zero_prices
UNION ALL SELECT 'orphan_order_items', count(*) FROM orphan_order_items
