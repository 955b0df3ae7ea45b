-- The city dictionary with the first acceptable offer for each new variant.
SELECT variant, canonical, added
FROM (
    SELECT variant, canonical, false AS added, NULL AS entry_no FROM city_mapping
    UNION ALL
    SELECT variant, canonical, true, entry_no
    FROM new_city_pairs
    WHERE length(variant) <= 50 AND length(canonical) <= 50
)
QUALIFY row_number() OVER (PARTITION BY variant ORDER BY added, entry_no) = 1
