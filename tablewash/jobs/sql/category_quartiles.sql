-- The price quartiles and fences of each category. In whole cents, quarters are exact even as doubles.
-- uses: unified_products
SELECT category, n_prices, low / 100 AS q1, high / 100 AS q3,
       (2.5 * low - 1.5 * high) / 100 AS lower_fence, (2.5 * high - 1.5 * low) / 100 AS upper_fence
FROM (
    SELECT category, count(unit_price) AS n_prices,
           quantile_cont((unit_price * 100)::DOUBLE, 0.25) AS low,
           quantile_cont((unit_price * 100)::DOUBLE, 0.75) AS high
    FROM unified_products
    GROUP BY category
)
