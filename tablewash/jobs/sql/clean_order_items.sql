-- The kept lines that are no returns.
-- uses: kept_lines
SELECT * FROM kept_lines WHERE coalesce(quantity, 0) >= 0
