-- Null keys, orphans and childless parents per stage and link.
-- uses: link_keys
SELECT stage, link,
       count(*) FILTER (is_child) AS n_rows,
       count(*) FILTER (is_child AND id IS NULL) AS n_null,
       count(id) FILTER (only_children) AS n_orphan,
       count(DISTINCT id) FILTER (only_children) AS n_missing_ids,
       count(DISTINCT id) FILTER (NOT any_child) AS n_childless
FROM (
    SELECT stage,
           unnest(['orders_customers', 'order_items_orders', 'order_items_products', 'inventory_products']) AS link
    FROM (VALUES ('raw'), ('clean')) AS stages (stage)
)
LEFT JOIN (
    SELECT *, bool_and(is_child) OVER same_id AS only_children, bool_or(is_child) OVER same_id AS any_child
    FROM link_keys
    WINDOW same_id AS (PARTITION BY stage, link, id)
) USING (stage, link)
GROUP BY stage, link
