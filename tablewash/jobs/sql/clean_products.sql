-- The unified and flagged products, with the placeholder.
-- uses: unified_products
SELECT *, coalesce(unit_price <= 0, false) AS needs_review FROM unified_products
UNION ALL
SELECT -1, 'Produkt zarchiwizowany / brak danych', 'Nieznana', 'Nieznana', 0, 0, NULL, false, false
WHERE -1 NOT IN (SELECT product_id FROM raw_products)
