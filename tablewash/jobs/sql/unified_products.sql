-- The raw products with their categories unified.
SELECT raw_products.* REPLACE (coalesce(proper_name, category) AS category)
FROM raw_products
LEFT JOIN (
    VALUES ('elektronika', 'Elektronika'), ('electronics', 'Elektronika'),
           ('moda damska', 'Moda damska'), ('women fashion', 'Moda damska'),
           ('moda męska', 'Moda męska'),
           ('dom i wnętrza', 'Dom i wnętrza'),
           ('uroda', 'Uroda'), ('beauty', 'Uroda'),
           ('sport', 'Sport'),
           ('dziecko', 'Dziecko'),
           ('akcesoria', 'Akcesoria')
) AS names (spelling, proper_name) ON spelling = lower(trim(category, ' '))
