-- The clean customers who have no clean order.
-- uses: clean_customers clean_orders
SELECT * FROM clean_customers ANTI JOIN clean_orders USING (customer_id)
