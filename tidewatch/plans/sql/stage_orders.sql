SELECT order_id, customer_id, service_name, order_status,
       CAST(amount AS DECIMAL(18,2)) AS amount, upper(currency) AS currency, region,
       CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS created_at, CASE WHEN regexp_full_match(trim(updated_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(updated_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS updated_at,
       payment_method, is_priority_order
FROM order_feed WHERE order_id IS NOT NULL
