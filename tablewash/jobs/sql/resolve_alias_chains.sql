-- Each merged account with the end of its chain of links.
-- uses: customer_id_map
SELECT old_id, arg_max(new_id, hops) AS final_id, max(hops) AS hops,
       (SELECT count(DISTINCT order_id) FROM raw_orders WHERE customer_id = old_id) AS n_orders
FROM (
    WITH RECURSIVE walk AS (
        SELECT old_id, new_id, 1 AS hops FROM customer_id_map
        UNION ALL
        SELECT walk.old_id, link.new_id, hops + 1 FROM walk JOIN customer_id_map AS link ON link.old_id = walk.new_id
    )
    SELECT * FROM walk
)
GROUP BY old_id
