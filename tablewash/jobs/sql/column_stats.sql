-- Range and mean of prices and costs, and the latest birth.
SELECT *
FROM (
    SELECT min(price) AS line_price_min, max(price) AS line_price_max, avg(price) AS line_price_mean
    FROM (SELECT unit_price_at_order AS price FROM raw_order_items)
)
POSITIONAL JOIN (
    SELECT min(unit_price) AS price_min, max(unit_price) AS price_max, avg(unit_price) AS price_mean,
           min(unit_cost) AS cost_min, max(unit_cost) AS cost_max, avg(unit_cost) AS cost_mean
    FROM raw_products
)
POSITIONAL JOIN (SELECT max(birth_date) AS latest_birth_date FROM raw_customers)
