-- Each delivered order line with its status and, if it loads, its order.
SELECT line_id, status,
       loaded[1]::BIGINT AS order_id, loaded[2]::BIGINT AS customer_id,
       loaded[3] AS order_date, loaded[4] AS order_status, loaded[5] AS payment_method,
       loaded[6]::DECIMAL(12, 2) AS shipping_cost, loaded[7]::DECIMAL(12, 2) AS total_amount,
       loaded[8] AS marketing_channel
FROM (
    SELECT line_id,
           CASE
               WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){8}') THEN 'bad_fields'
               WHEN fields[1] IS NULL
                   OR NOT regexp_full_match(fields[1], '\d{1,18}')
                   OR NOT regexp_full_match(fields[2], '\d{1,18}')
                   OR NOT regexp_full_match(fields[6], '-?\d{1,10}(\.\d\d?)?')
                   OR NOT regexp_full_match(fields[7], '-?\d{1,10}(\.\d\d?)?') THEN 'bad_value'
               ELSE 'loaded'
           END AS status,
           if(status = 'loaded', fields, NULL) AS loaded
    FROM (
        SELECT line_id, line_text,
               [
                   if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
                   FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
               ] AS fields
        FROM order_csv_lines
        WHERE line_text NOT IN (
            '',
            'order_id,customer_id,order_date,order_status,payment_method,shipping_cost,total_amount,marketing_channel'
        )
    )
)
