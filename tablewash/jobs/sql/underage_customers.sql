-- The customers under eighteen on the run date.
SELECT * FROM raw_customers WHERE birth_date > '2008-08-19'
