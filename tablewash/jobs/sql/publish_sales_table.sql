-- Every clean order line with the facts of its order, customer and product.
-- uses: clean_order_items clean_orders clean_customers clean_products
SELECT order_item_id, order_id, order_date, date_trunc('month', order_date)::DATE AS order_month, order_status,
       customer_id, city, product_id, category, needs_review, quantity,
       (quantity::DECIMAL(20, 0) * unit_price_at_order * (100 - discount_pct::BIGINT) * 0.01)::DECIMAL(38, 4) AS net_amount,
       (quantity::DECIMAL(20, 0) * unit_cost)::DECIMAL(22, 2) AS cost_amount
FROM clean_order_items
LEFT JOIN clean_orders USING (order_id)
LEFT JOIN clean_customers USING (customer_id)
LEFT JOIN clean_products USING (product_id)
