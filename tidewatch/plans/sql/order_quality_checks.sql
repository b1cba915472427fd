WITH c AS (
  SELECT count(*) AS rows, count(*) FILTER (WHERE amount < 0) AS neg,
         count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP', 'INR')) AS cur,
         count(*) FILTER (WHERE amount IS NULL) AS nul,
         count(*) - count(DISTINCT order_id) - CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END AS dup
  FROM (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS created_at_p FROM order_feed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, customer_id ASC NULLS LAST, service_name ASC NULLS LAST, order_status ASC NULLS LAST, amount ASC NULLS LAST, currency ASC NULLS LAST, region ASC NULLS LAST, created_at ASC NULLS LAST, updated_at ASC NULLS LAST, payment_method ASC NULLS LAST, is_priority_order ASC NULLS LAST) AS rn
  FROM parsed WHERE created_at_p IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT order_id, customer_id, service_name, lower(trim(order_status, ' ')) AS order_status, amount,
       upper(trim(currency, ' ')) AS currency, lower(trim(region, ' ')) AS region, created_at_p AS created_at,
       CASE WHEN regexp_full_match(trim(updated_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(updated_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS updated_at, payment_method, is_priority_order,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1) o)
SELECT 'orders' AS dataset_name, * FROM (
SELECT 'negative_amount' AS check_name, CASE WHEN neg > 50 THEN 'fail' WHEN neg > 0 THEN 'warn' ELSE 'pass' END AS status, round((CASE WHEN rows > 0 THEN neg / rows ELSE 0.0 END), 6) AS observed_value, 0.0::DOUBLE AS threshold, CAST(neg AS BIGINT) AS bad_record_count, CASE WHEN neg > 50 THEN 'high' WHEN neg > 0 THEN 'medium' ELSE 'none' END AS severity FROM c
UNION ALL
SELECT 'invalid_currency' AS check_name, CASE WHEN cur > 0 THEN 'fail' ELSE 'pass' END AS status, CAST(cur AS DOUBLE) AS observed_value, 0.0::DOUBLE AS threshold, CAST(cur AS BIGINT) AS bad_record_count, CASE WHEN cur > 0 THEN 'high' ELSE 'none' END AS severity FROM c
UNION ALL
SELECT 'null_spike_amount' AS check_name, CASE WHEN (CASE WHEN rows > 0 THEN nul / rows ELSE 0.0 END) > 0.05 THEN 'fail' WHEN (CASE WHEN rows > 0 THEN nul / rows ELSE 0.0 END) > 0.01 THEN 'warn' WHEN nul > 0 THEN 'warn' ELSE 'pass' END AS status, round((CASE WHEN rows > 0 THEN nul / rows ELSE 0.0 END), 6) AS observed_value, 0.01::DOUBLE AS threshold, CAST(nul AS BIGINT) AS bad_record_count, CASE WHEN (CASE WHEN rows > 0 THEN nul / rows ELSE 0.0 END) > 0.05 THEN 'critical' WHEN (CASE WHEN rows > 0 THEN nul / rows ELSE 0.0 END) > 0.01 THEN 'medium' WHEN nul > 0 THEN 'low' ELSE 'none' END AS severity FROM c
UNION ALL
SELECT 'duplicate_records' AS check_name, CASE WHEN (CASE WHEN rows > 0 THEN dup / rows ELSE 0.0 END) > 0.01 THEN 'fail' WHEN dup > 0 THEN 'warn' ELSE 'pass' END AS status, round((CASE WHEN rows > 0 THEN dup / rows ELSE 0.0 END), 6) AS observed_value, 0.01::DOUBLE AS threshold, CAST(dup AS BIGINT) AS bad_record_count, CASE WHEN (CASE WHEN rows > 0 THEN dup / rows ELSE 0.0 END) > 0.01 THEN 'high' WHEN dup > 0 THEN 'medium' ELSE 'none' END AS severity FROM c
UNION ALL
SELECT 'bad_record_ratio' AS check_name, CASE WHEN (CASE WHEN rows > 0 THEN (neg + cur + nul) / rows ELSE 0.0 END) > 0.05 THEN 'fail' WHEN (CASE WHEN rows > 0 THEN (neg + cur + nul) / rows ELSE 0.0 END) > 0.01 THEN 'warn' WHEN neg + cur + nul > 0 THEN 'warn' ELSE 'pass' END AS status, round((CASE WHEN rows > 0 THEN (neg + cur + nul) / rows ELSE 0.0 END), 6) AS observed_value, 0.05::DOUBLE AS threshold, CAST(neg + cur + nul AS BIGINT) AS bad_record_count, CASE WHEN (CASE WHEN rows > 0 THEN (neg + cur + nul) / rows ELSE 0.0 END) > 0.05 THEN 'high' WHEN (CASE WHEN rows > 0 THEN (neg + cur + nul) / rows ELSE 0.0 END) > 0.01 THEN 'medium' WHEN neg + cur + nul > 0 THEN 'low' ELSE 'none' END AS severity FROM c
) t
