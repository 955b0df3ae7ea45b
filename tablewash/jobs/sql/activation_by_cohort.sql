-- Customers, those without orders and the median wait for a first order, per cohort.
-- uses: clean_customers clean_orders date_texts
SELECT date_trunc('month', day)::DATE AS cohort_month, marketing_channel, count(*) AS n_customers,
       count(*) - count(n_orders) AS n_without_orders, median(first_order - day)::DOUBLE AS median_wait_days
FROM clean_customers
LEFT JOIN date_texts ON date_text = registration_date
LEFT JOIN (
    SELECT customer_id, count(*) AS n_orders, min(order_date) AS first_order FROM clean_orders GROUP BY ALL
) USING (customer_id)
GROUP BY ALL
