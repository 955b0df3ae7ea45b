-- The customers of each city once the dictionary is applied.
SELECT mapped AS city, count(*) AS n_rows, count(*) FILTER (typed IS DISTINCT FROM mapped) AS n_changed,
       count(DISTINCT typed) AS n_spellings, (mapped IN (SELECT canonical FROM city_mapping)) IS TRUE AS is_canonical
FROM (
    SELECT city AS typed, coalesce(canonical, city) AS mapped
    FROM raw_customers
    LEFT JOIN city_mapping ON variant = lower(city)
)
GROUP BY mapped
