-- The usual misspellings of known cities that point to one city and that the dictionary lacks.
SELECT variant, min(canonical) AS canonical, (SELECT count(*) FROM raw_customers WHERE lower(city) = variant) AS n_rows
FROM (
    SELECT canonical, lower(canonical) AS name,
           unnest([name, name[:-2]] || [name[:place] || name[place:] FOR place IN generate_series(1, length(name))])
               AS variant
    FROM city_mapping
)
ANTI JOIN city_mapping USING (variant)
WHERE trim(variant, ' ') <> ''
GROUP BY variant
HAVING count(DISTINCT canonical) = 1
