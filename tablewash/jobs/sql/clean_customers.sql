-- The repaired accounts that survive both merges.
-- uses: repaired_contacts ranked_accounts customer_id_map
SELECT * EXCLUDE (kind, origin, signed_up_at)
FROM repaired_contacts
WHERE kind = 'account'
  AND customer_id IN (
      SELECT customer_id FROM ranked_accounts WHERE dup_rank = 1 EXCEPT SELECT old_id FROM customer_id_map
  )
