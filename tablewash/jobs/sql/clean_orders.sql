-- The orders that are no duplicates, with dates read and blank payment methods nulled.
-- uses: merged_orders date_texts
SELECT order_id, customer_id, day AS order_date, order_status,
       if(trim(payment_method, ' ') = '', NULL, payment_method) AS payment_method,
       shipping_cost, total_amount, marketing_channel
FROM merged_orders
LEFT JOIN date_texts ON date_text = order_date
WHERE order_id = kept_id
