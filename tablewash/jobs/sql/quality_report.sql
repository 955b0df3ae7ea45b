-- The rows that break each rule before and after cleaning.
-- uses: clean_customers clean_orders clean_order_items clean_products clean_inventory merged_orders
SELECT table_name, rule,
       coalesce(max(n) FILTER (NOT clean), 0) AS n_before, coalesce(max(n) FILTER (clean), 0) AS n_after
FROM (
    SELECT 'customers' AS table_name, clean,
           count(*) FILTER (email <> lower(trim(email, ' '))) AS email_unnormalized,
           count(*) - count(DISTINCT [lower(trim(email, ' '))]) AS email_surplus,
           count(*) FILTER (contains(email, '_dup@')) AS email_alias,
           count(*) FILTER (coalesce(phone, '') = '') AS phone_missing,
           count(*) FILTER (NOT regexp_full_match(phone, 'unknown|\+48\d{9}')) AS phone_format,
           count(*) FILTER (NOT regexp_full_match(postal_code, 'do weryf|\d\d-\d\d\d')) AS postal_format,
           count(*) FILTER (postal_code = 'do weryf') AS postal_review
    FROM (SELECT false AS clean, * FROM raw_customers UNION ALL SELECT true, * FROM clean_customers)
    GROUP BY ROLLUP (clean)
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, clean,
           count(*) - count(DISTINCT (customer_id, original_date)) AS order_surplus,
           count(*) FILTER (trim(payment_method, ' ') = '') AS payment_blank,
           count(*) FILTER (NOT regexp_full_match(order_date, '\d{4}-\d\d-\d\d')) AS date_format,
           count(*) FILTER (order_date IS NULL) AS date_missing
    FROM (
        SELECT false AS clean, customer_id, payment_method, order_date, order_date AS original_date FROM raw_orders
        UNION ALL
        SELECT true, o.customer_id, o.payment_method, o.order_date::VARCHAR, merged_orders.order_date
        FROM clean_orders AS o
        JOIN merged_orders USING (order_id)
    )
    GROUP BY ROLLUP (clean)
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, clean,
           count(*) FILTER (quantity < 0) AS quantity_negative,
           count(*) FILTER (known IS NOT TRUE) AS product_orphan
    FROM (
        SELECT false AS clean, quantity, product_id IN (SELECT product_id FROM raw_products) AS known
        FROM raw_order_items
        UNION ALL
        SELECT true, quantity, product_id IN (SELECT product_id FROM clean_products) FROM clean_order_items
    )
    GROUP BY ROLLUP (clean)
    UNION ALL BY NAME
    SELECT 'products' AS table_name, clean,
           count(*) FILTER (category NOT IN (
               'Elektronika', 'Moda damska', 'Moda męska', 'Dom i wnętrza', 'Uroda', 'Sport', 'Dziecko', 'Akcesoria'
           )) AS category_nonstandard
    FROM (SELECT false AS clean, category FROM raw_products UNION ALL SELECT true, category FROM clean_products)
    GROUP BY ROLLUP (clean)
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, clean,
           count(*) FILTER (stock_quantity < 0) AS stock_negative,
           count(*) FILTER (regexp_matches(warehouse_location, '^ | $')) AS location_untrimmed
    FROM (SELECT false AS clean, * FROM raw_inventory UNION ALL SELECT true, * FROM clean_inventory)
    GROUP BY ROLLUP (clean)
)
UNPIVOT (n FOR rule IN (COLUMNS(* EXCLUDE (table_name, clean))))
GROUP BY table_name, rule
