-- The date texts without the ISO shape.
-- uses: raw_cells
SELECT *
FROM raw_cells
WHERE column_name IN ('registration_date', 'order_date') AND NOT regexp_full_match(raw_value, '\d{4}-\d\d-\d\d')
