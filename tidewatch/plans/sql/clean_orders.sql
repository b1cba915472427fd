WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS created_at_p FROM order_feed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, customer_id ASC NULLS LAST, service_name ASC NULLS LAST, order_status ASC NULLS LAST, amount ASC NULLS LAST, currency ASC NULLS LAST, region ASC NULLS LAST, created_at ASC NULLS LAST, updated_at ASC NULLS LAST, payment_method ASC NULLS LAST, is_priority_order ASC NULLS LAST) AS rn
  FROM parsed WHERE created_at_p IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT order_id, customer_id, service_name, lower(trim(order_status, ' ')) AS order_status, amount,
       upper(trim(currency, ' ')) AS currency, lower(trim(region, ' ')) AS region, created_at_p AS created_at,
       CASE WHEN regexp_full_match(trim(updated_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(updated_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS updated_at, payment_method, is_priority_order,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1
