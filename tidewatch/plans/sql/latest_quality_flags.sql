SELECT * FROM (SELECT order_id, amount, currency, created_at,
       CASE WHEN amount <= 0 THEN 'negative_amount' WHEN amount > 10000 THEN 'suspicious_amount' ELSE 'ok' END AS quality_flag,
       TIMESTAMP '2026-06-01 00:00:00' AS checked_at
FROM (SELECT * FROM (SELECT order_id, customer_id, service_name, order_status,
       CAST(amount AS DECIMAL(18,2)) AS amount, upper(currency) AS currency, region,
       CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS created_at, CASE WHEN regexp_full_match(trim(updated_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(updated_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS updated_at,
       payment_method, is_priority_order
FROM order_feed WHERE order_id IS NOT NULL) s
WHERE created_at IS NOT NULL AND created_at >= TIMESTAMP '2020-01-01 00:00:00' AND created_at <= TIMESTAMP '2026-06-01 00:00:00'
  AND currency IN ('USD', 'EUR', 'GBP', 'INR') AND amount > 0 AND order_id IS NOT NULL) v) q ORDER BY checked_at DESC, order_id ASC, created_at ASC LIMIT 100
