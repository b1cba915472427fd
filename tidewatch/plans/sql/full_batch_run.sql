SELECT 'ingest' AS stage, 'bronze_orders' AS table_name, (SELECT count(*) FROM (SELECT * FROM order_feed) x) AS row_count
UNION ALL
SELECT 'ingest' AS stage, 'bronze_security_logs' AS table_name, (SELECT count(*) FROM (SELECT * FROM security_logs) x) AS row_count
UNION ALL
SELECT 'ingest' AS stage, 'bronze_admin_events' AS table_name, (SELECT count(*) FROM (SELECT * FROM admin_events) x) AS row_count
UNION ALL
SELECT 'ingest' AS stage, 'bronze_pipeline_logs' AS table_name, (SELECT count(*) FROM (SELECT * FROM pipeline_logs) x) AS row_count
UNION ALL
SELECT 'clean' AS stage, 'silver_orders' AS table_name, (SELECT count(*) FROM (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS created_at_p FROM order_feed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, customer_id ASC NULLS LAST, service_name ASC NULLS LAST, order_status ASC NULLS LAST, amount ASC NULLS LAST, currency ASC NULLS LAST, region ASC NULLS LAST, created_at ASC NULLS LAST, updated_at ASC NULLS LAST, payment_method ASC NULLS LAST, is_priority_order ASC NULLS LAST) AS rn
  FROM parsed WHERE created_at_p IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
)
SELECT order_id, customer_id, service_name, lower(trim(order_status, ' ')) AS order_status, amount,
       upper(trim(currency, ' ')) AS currency, lower(trim(region, ' ')) AS region, created_at_p AS created_at,
       CASE WHEN regexp_full_match(trim(updated_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(updated_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS updated_at, payment_method, is_priority_order,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1) x) AS row_count
UNION ALL
SELECT 'clean' AS stage, 'silver_security_logs' AS table_name, (SELECT count(*) FROM (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time_p FROM security_logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, event_type ASC NULLS LAST, user_email ASC NULLS LAST, source_ip ASC NULLS LAST, region ASC NULLS LAST, event_time ASC NULLS LAST, success ASC NULLS LAST, risk_score ASC NULLS LAST, device_type ASC NULLS LAST) AS rn
  FROM parsed WHERE event_time_p IS NOT NULL AND event_id IS NOT NULL AND user_email IS NOT NULL AND source_ip IS NOT NULL
)
SELECT event_id, lower(trim(event_type, ' ')) AS event_type, user_email, source_ip, lower(trim(region, ' ')) AS region,
       event_time_p AS event_time,
       CASE lower(success) WHEN 'true' THEN true WHEN 'false' THEN false END AS success,
       risk_score, device_type, TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1) x) AS row_count
UNION ALL
SELECT 'clean' AS stage, 'silver_admin_events' AS table_name, (SELECT count(*) FROM (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time_p FROM admin_events
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY admin_event_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, admin_user ASC NULLS LAST, action ASC NULLS LAST, target_service ASC NULLS LAST, region ASC NULLS LAST, event_time ASC NULLS LAST, change_summary ASC NULLS LAST, risk_level ASC NULLS LAST, source_ip ASC NULLS LAST) AS rn
  FROM parsed WHERE event_time_p IS NOT NULL AND admin_event_id IS NOT NULL AND admin_user IS NOT NULL AND action IS NOT NULL
)
SELECT admin_event_id, admin_user, lower(trim(action, ' ')) AS action, lower(trim(target_service, ' ')) AS target_service,
       lower(trim(region, ' ')) AS region, event_time_p AS event_time, change_summary, risk_level, source_ip,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1) x) AS row_count
UNION ALL
SELECT 'clean' AS stage, 'silver_pipeline_logs' AS table_name, (SELECT count(*) FROM (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(start_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(start_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS start_time_p FROM pipeline_logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, pipeline_name ASC NULLS LAST, region ASC NULLS LAST, status ASC NULLS LAST, start_time ASC NULLS LAST, end_time ASC NULLS LAST, duration_seconds ASC NULLS LAST, records_processed ASC NULLS LAST, error_message ASC NULLS LAST, trigger_type ASC NULLS LAST) AS rn
  FROM parsed WHERE start_time_p IS NOT NULL AND run_id IS NOT NULL AND pipeline_name IS NOT NULL
)
SELECT run_id, lower(trim(pipeline_name, ' ')) AS pipeline_name, lower(trim(region, ' ')) AS region,
       lower(trim(status, ' ')) AS status, start_time_p AS start_time, CASE WHEN regexp_full_match(trim(end_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(end_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS end_time,
       CAST(duration_seconds AS INTEGER) AS duration_seconds, CAST(records_processed AS BIGINT) AS records_processed,
       lower(trim(error_message, ' ')) AS error_message, lower(trim(trigger_type, ' ')) AS trigger_type,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1) x) AS row_count
UNION ALL
SELECT 'clean' AS stage, 'bad_records_summary' AS table_name, (SELECT count(*) FROM (SELECT dataset_name, rule_failed, bad_record_count, TIMESTAMP '2026-06-01 00:00:00' AS summary_created_at, DATE '2026-06-01' AS summary_created_date
FROM (
SELECT 'orders' AS dataset_name, 'invalid_or_missing_timestamp' AS rule_failed, count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NULL) AS bad_record_count FROM order_feed
UNION ALL
SELECT 'orders', 'missing_order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_feed
UNION ALL
SELECT 'orders', 'missing_customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM order_feed
UNION ALL
SELECT 'orders', 'duplicate_records_removed', count(*) - count(DISTINCT order_id) FROM order_feed WHERE CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL
UNION ALL
SELECT 'security_logs' AS dataset_name, 'invalid_or_missing_timestamp' AS rule_failed, count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NULL) AS bad_record_count FROM security_logs
UNION ALL
SELECT 'security_logs', 'missing_event_id', count(*) FILTER (WHERE event_id IS NULL) FROM security_logs
UNION ALL
SELECT 'security_logs', 'missing_user_email', count(*) FILTER (WHERE user_email IS NULL) FROM security_logs
UNION ALL
SELECT 'security_logs', 'missing_source_ip', count(*) FILTER (WHERE source_ip IS NULL) FROM security_logs
UNION ALL
SELECT 'security_logs', 'duplicate_records_removed', count(*) - count(DISTINCT event_id) FROM security_logs WHERE CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NOT NULL AND event_id IS NOT NULL AND user_email IS NOT NULL AND source_ip IS NOT NULL
UNION ALL
SELECT 'admin_events' AS dataset_name, 'invalid_or_missing_timestamp' AS rule_failed, count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NULL) AS bad_record_count FROM admin_events
UNION ALL
SELECT 'admin_events', 'missing_admin_event_id', count(*) FILTER (WHERE admin_event_id IS NULL) FROM admin_events
UNION ALL
SELECT 'admin_events', 'missing_admin_user', count(*) FILTER (WHERE admin_user IS NULL) FROM admin_events
UNION ALL
SELECT 'admin_events', 'missing_action', count(*) FILTER (WHERE action IS NULL) FROM admin_events
UNION ALL
SELECT 'admin_events', 'duplicate_records_removed', count(*) - count(DISTINCT admin_event_id) FROM admin_events WHERE CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NOT NULL AND admin_event_id IS NOT NULL AND admin_user IS NOT NULL AND action IS NOT NULL
UNION ALL
SELECT 'pipeline_logs' AS dataset_name, 'invalid_or_missing_start_time' AS rule_failed, count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(start_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(start_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NULL) AS bad_record_count FROM pipeline_logs
UNION ALL
SELECT 'pipeline_logs', 'missing_run_id', count(*) FILTER (WHERE run_id IS NULL) FROM pipeline_logs
UNION ALL
SELECT 'pipeline_logs', 'missing_pipeline_name', count(*) FILTER (WHERE pipeline_name IS NULL) FROM pipeline_logs
UNION ALL
SELECT 'pipeline_logs', 'duplicate_records_removed', count(*) - count(DISTINCT run_id) FROM pipeline_logs WHERE CASE WHEN regexp_full_match(trim(start_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(start_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NOT NULL AND run_id IS NOT NULL AND pipeline_name IS NOT NULL
) t) x) AS row_count
UNION ALL
SELECT 'grade' AS stage, 'check_results' AS table_name, (SELECT count(*) FROM (SELECT *, CASE WHEN check_name IN ('negative_amount', 'null_spike_amount', 'duplicate_records', 'bad_record_ratio', 'pipeline_failure_rate')
         THEN 'Found ' || format('{:,}', bad_record_count) || ' records failing ' || check_name || ' (' || printf('%.2f', observed_value * 100) || '% of rows).'
         ELSE 'Found ' || format('{:,}', bad_record_count) || ' records failing ' || check_name || '.' END AS details,
       md5(dataset_name || '|' || check_name || '|' || '2026-06-01 00:00:00') AS result_id,
       TIMESTAMP '2026-06-01 00:00:00' AS run_timestamp, DATE '2026-06-01' AS run_date
FROM (SELECT * FROM (WITH c AS (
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
) t) o UNION ALL SELECT * FROM (WITH runs AS (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(start_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(start_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS start_time_p FROM pipeline_logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, pipeline_name ASC NULLS LAST, region ASC NULLS LAST, status ASC NULLS LAST, start_time ASC NULLS LAST, end_time ASC NULLS LAST, duration_seconds ASC NULLS LAST, records_processed ASC NULLS LAST, error_message ASC NULLS LAST, trigger_type ASC NULLS LAST) AS rn
  FROM parsed WHERE start_time_p IS NOT NULL AND run_id IS NOT NULL AND pipeline_name IS NOT NULL
)
SELECT run_id, lower(trim(pipeline_name, ' ')) AS pipeline_name, lower(trim(region, ' ')) AS region,
       lower(trim(status, ' ')) AS status, start_time_p AS start_time, CASE WHEN regexp_full_match(trim(end_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(end_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS end_time,
       CAST(duration_seconds AS INTEGER) AS duration_seconds, CAST(records_processed AS BIGINT) AS records_processed,
       lower(trim(error_message, ' ')) AS error_message, lower(trim(trigger_type, ' ')) AS trigger_type,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1),
l AS (SELECT pipeline_name, max(start_time) AS latest FROM runs GROUP BY 1),
c AS (
  SELECT count(*) AS rows, count(*) FILTER (WHERE status = 'failed') AS failed,
         count(*) FILTER (WHERE error_message = 'row_count_anomaly_detected') AS anomaly,
         count(*) FILTER (WHERE error_message IN ('null_spike_detected', 'minor_null_spike_detected')) AS spike,
         count(*) FILTER (WHERE error_message IN ('schema_mismatch_detected', 'missing_required_column')) AS drift,
         (SELECT count(*) FROM l WHERE epoch((SELECT max(latest) FROM l)) - epoch(latest) > 6 * 3600) AS stale,
         0 AS missing
  FROM runs)
SELECT 'pipeline_logs' AS dataset_name, * FROM (
SELECT 'pipeline_failure_rate' AS check_name, CASE WHEN (CASE WHEN rows > 0 THEN failed / rows ELSE 0.0 END) > 0.15 THEN 'fail' WHEN (CASE WHEN rows > 0 THEN failed / rows ELSE 0.0 END) > 0.05 THEN 'warn' ELSE 'pass' END AS status, round((CASE WHEN rows > 0 THEN failed / rows ELSE 0.0 END), 6) AS observed_value, 0.15::DOUBLE AS threshold, CAST(failed AS BIGINT) AS bad_record_count, CASE WHEN (CASE WHEN rows > 0 THEN failed / rows ELSE 0.0 END) > 0.15 THEN 'critical' WHEN (CASE WHEN rows > 0 THEN failed / rows ELSE 0.0 END) > 0.05 THEN 'high' ELSE 'none' END AS severity FROM c
UNION ALL
SELECT 'row_count_anomaly' AS check_name, CASE WHEN anomaly > 100 THEN 'fail' WHEN anomaly > 0 THEN 'warn' ELSE 'pass' END AS status, CAST(anomaly AS DOUBLE) AS observed_value, 100.0::DOUBLE AS threshold, CAST(anomaly AS BIGINT) AS bad_record_count, CASE WHEN anomaly > 100 THEN 'high' WHEN anomaly > 0 THEN 'medium' ELSE 'none' END AS severity FROM c
UNION ALL
SELECT 'null_spike_pipeline' AS check_name, CASE WHEN spike > 100 THEN 'fail' WHEN spike > 0 THEN 'warn' ELSE 'pass' END AS status, CAST(spike AS DOUBLE) AS observed_value, 100.0::DOUBLE AS threshold, CAST(spike AS BIGINT) AS bad_record_count, CASE WHEN spike > 100 THEN 'high' WHEN spike > 0 THEN 'medium' ELSE 'none' END AS severity FROM c
UNION ALL
SELECT 'schema_drift' AS check_name, CASE WHEN missing > 0 THEN 'fail' WHEN drift > 50 THEN 'fail' WHEN drift > 0 THEN 'warn' ELSE 'pass' END AS status, CAST(drift + missing AS DOUBLE) AS observed_value, 0.0::DOUBLE AS threshold, CAST(drift + missing AS BIGINT) AS bad_record_count, CASE WHEN missing > 0 THEN 'critical' WHEN drift > 50 THEN 'high' WHEN drift > 0 THEN 'medium' ELSE 'none' END AS severity FROM c
UNION ALL
SELECT 'freshness_failure' AS check_name, CASE WHEN stale > 0 THEN 'fail' ELSE 'pass' END AS status, CAST(stale AS DOUBLE) AS observed_value, 0.0::DOUBLE AS threshold, CAST(stale AS BIGINT) AS bad_record_count, CASE WHEN stale > 0 THEN 'high' ELSE 'none' END AS severity FROM c
) t) r) c) x) AS row_count
UNION ALL
SELECT 'score' AS stage, 'gold_scored_runs' AS table_name, (SELECT count(*) FROM (WITH runs AS (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(start_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(start_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS start_time_p FROM pipeline_logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, pipeline_name ASC NULLS LAST, region ASC NULLS LAST, status ASC NULLS LAST, start_time ASC NULLS LAST, end_time ASC NULLS LAST, duration_seconds ASC NULLS LAST, records_processed ASC NULLS LAST, error_message ASC NULLS LAST, trigger_type ASC NULLS LAST) AS rn
  FROM parsed WHERE start_time_p IS NOT NULL AND run_id IS NOT NULL AND pipeline_name IS NOT NULL
)
SELECT run_id, lower(trim(pipeline_name, ' ')) AS pipeline_name, lower(trim(region, ' ')) AS region,
       lower(trim(status, ' ')) AS status, start_time_p AS start_time, CASE WHEN regexp_full_match(trim(end_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(end_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS end_time,
       CAST(duration_seconds AS INTEGER) AS duration_seconds, CAST(records_processed AS BIGINT) AS records_processed,
       lower(trim(error_message, ' ')) AS error_message, lower(trim(trigger_type, ' ')) AS trigger_type,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1),
stats AS (SELECT pipeline_name, round(avg(duration_seconds), 1) AS avg_duration_seconds,
                 CAST(quantile_disc(duration_seconds, 0.9) AS INTEGER) AS p90_duration_seconds
          FROM runs GROUP BY pipeline_name),
f AS (
  SELECT r.run_id, r.pipeline_name, r.status, r.start_time, r.end_time, r.duration_seconds, r.records_processed,
         r.error_message, r.trigger_type, s.avg_duration_seconds, s.p90_duration_seconds,
         r.status = 'failed' AS is_failed, r.status = 'warning' AS is_warning,
         r.duration_seconds > s.p90_duration_seconds AS is_slow,
         r.error_message = 'row_count_anomaly_detected' AS is_row_count_anomaly,
         r.error_message IN ('null_spike_detected', 'minor_null_spike_detected') AS is_null_spike,
         r.error_message IN ('schema_mismatch_detected', 'missing_required_column') AS is_schema_drift
  FROM runs r LEFT JOIN stats s USING (pipeline_name))
SELECT *, CAST(greatest(0, 100 - CASE WHEN is_failed THEN 50 ELSE 0 END - CASE WHEN is_warning THEN 10 ELSE 0 END
         - CASE WHEN is_slow THEN 15 ELSE 0 END - CASE WHEN is_row_count_anomaly THEN 15 ELSE 0 END
         - CASE WHEN is_null_spike THEN 15 ELSE 0 END - CASE WHEN is_schema_drift THEN 25 ELSE 0 END) AS INTEGER) AS reliability_score,
       TIMESTAMP '2026-06-01 00:00:00' AS gold_load_timestamp
FROM f) x) AS row_count
UNION ALL
SELECT 'score' AS stage, 'incident_events' AS table_name, (SELECT count(*) FROM (SELECT event_id, event_time, source, event_type, entity, severity, description, evidence, created_at FROM (SELECT 'RUN_INCIDENT_' || run_id AS event_id, start_time AS event_time, 'data_reliability' AS source,
       CASE WHEN status = 'failed' THEN 'pipeline_' || error_message ELSE 'pipeline_warning' END AS event_type,
       pipeline_name AS entity,
       CASE WHEN is_schema_drift THEN 'critical' WHEN status = 'failed' THEN 'high' ELSE 'medium' END AS severity,
       CASE WHEN status = 'failed' AND error_message IS NULL THEN NULL
            ELSE 'Job ' || coalesce(pipeline_name, 'null') || ' ended with status ' || coalesce(status, 'null')
                 || ' (error ' || coalesce(error_message, 'none') || ') after '
                 || coalesce(CAST(duration_seconds AS VARCHAR), 'null') || ' seconds, '
                 || coalesce(CAST(records_processed AS VARCHAR), 'null') || ' records' END AS description,
       '{' || concat_ws(',', CASE WHEN run_id IS NOT NULL THEN '"run_id":' || to_json(run_id) END, CASE WHEN pipeline_name IS NOT NULL THEN '"pipeline_name":' || to_json(pipeline_name) END, CASE WHEN status IS NOT NULL THEN '"status":' || to_json(status) END, CASE WHEN start_time IS NOT NULL THEN '"start_time":"' || strftime(start_time, '%Y-%m-%dT%H:%M:%S') || '.000Z"' END, CASE WHEN end_time IS NOT NULL THEN '"end_time":"' || strftime(end_time, '%Y-%m-%dT%H:%M:%S') || '.000Z"' END, CASE WHEN duration_seconds IS NOT NULL THEN '"duration_seconds":' || CAST(duration_seconds AS VARCHAR) END, CASE WHEN records_processed IS NOT NULL THEN '"records_processed":' || CAST(records_processed AS VARCHAR) END, CASE WHEN error_message IS NOT NULL THEN '"error_message":' || to_json(error_message) END, CASE WHEN trigger_type IS NOT NULL THEN '"trigger_type":' || to_json(trigger_type) END, CASE WHEN is_slow IS NOT NULL THEN '"is_slow":' || CASE WHEN is_slow THEN 'true' ELSE 'false' END END, CASE WHEN is_row_count_anomaly IS NOT NULL THEN '"is_row_count_anomaly":' || CASE WHEN is_row_count_anomaly THEN 'true' ELSE 'false' END END, CASE WHEN reliability_score IS NOT NULL THEN '"reliability_score":' || CAST(reliability_score AS VARCHAR) END) || '}' AS evidence,
       TIMESTAMP '2026-06-01 00:00:00' AS created_at, run_id
FROM (WITH runs AS (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(start_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(start_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS start_time_p FROM pipeline_logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, pipeline_name ASC NULLS LAST, region ASC NULLS LAST, status ASC NULLS LAST, start_time ASC NULLS LAST, end_time ASC NULLS LAST, duration_seconds ASC NULLS LAST, records_processed ASC NULLS LAST, error_message ASC NULLS LAST, trigger_type ASC NULLS LAST) AS rn
  FROM parsed WHERE start_time_p IS NOT NULL AND run_id IS NOT NULL AND pipeline_name IS NOT NULL
)
SELECT run_id, lower(trim(pipeline_name, ' ')) AS pipeline_name, lower(trim(region, ' ')) AS region,
       lower(trim(status, ' ')) AS status, start_time_p AS start_time, CASE WHEN regexp_full_match(trim(end_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(end_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS end_time,
       CAST(duration_seconds AS INTEGER) AS duration_seconds, CAST(records_processed AS BIGINT) AS records_processed,
       lower(trim(error_message, ' ')) AS error_message, lower(trim(trigger_type, ' ')) AS trigger_type,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1),
stats AS (SELECT pipeline_name, round(avg(duration_seconds), 1) AS avg_duration_seconds,
                 CAST(quantile_disc(duration_seconds, 0.9) AS INTEGER) AS p90_duration_seconds
          FROM runs GROUP BY pipeline_name),
f AS (
  SELECT r.run_id, r.pipeline_name, r.status, r.start_time, r.end_time, r.duration_seconds, r.records_processed,
         r.error_message, r.trigger_type, s.avg_duration_seconds, s.p90_duration_seconds,
         r.status = 'failed' AS is_failed, r.status = 'warning' AS is_warning,
         r.duration_seconds > s.p90_duration_seconds AS is_slow,
         r.error_message = 'row_count_anomaly_detected' AS is_row_count_anomaly,
         r.error_message IN ('null_spike_detected', 'minor_null_spike_detected') AS is_null_spike,
         r.error_message IN ('schema_mismatch_detected', 'missing_required_column') AS is_schema_drift
  FROM runs r LEFT JOIN stats s USING (pipeline_name))
SELECT *, CAST(greatest(0, 100 - CASE WHEN is_failed THEN 50 ELSE 0 END - CASE WHEN is_warning THEN 10 ELSE 0 END
         - CASE WHEN is_slow THEN 15 ELSE 0 END - CASE WHEN is_row_count_anomaly THEN 15 ELSE 0 END
         - CASE WHEN is_null_spike THEN 15 ELSE 0 END - CASE WHEN is_schema_drift THEN 25 ELSE 0 END) AS INTEGER) AS reliability_score,
       TIMESTAMP '2026-06-01 00:00:00' AS gold_load_timestamp
FROM f) s WHERE status IN ('failed', 'warning')) r UNION ALL SELECT event_id, event_time, source, event_type, entity, severity, description, evidence, created_at FROM (SELECT 'CHECK_INCIDENT_' || md5(dataset_name || '|' || check_name || '|' || '2026-06-01 00:00:00') AS event_id,
       run_timestamp AS event_time, 'data_reliability' AS source, check_name AS event_type, dataset_name AS entity,
       severity, details AS description,
       '{' || concat_ws(',', CASE WHEN check_name IS NOT NULL THEN '"check_name":' || to_json(check_name) END, CASE WHEN dataset_name IS NOT NULL THEN '"dataset_name":' || to_json(dataset_name) END, CASE WHEN status IS NOT NULL THEN '"status":' || to_json(status) END, CASE WHEN observed_value IS NOT NULL THEN '"observed_value":' || CAST(observed_value AS VARCHAR) END, CASE WHEN threshold IS NOT NULL THEN '"threshold":' || CAST(threshold AS VARCHAR) END, CASE WHEN bad_record_count IS NOT NULL THEN '"bad_record_count":' || CAST(bad_record_count AS VARCHAR) END) || '}' AS evidence,
       TIMESTAMP '2026-06-01 00:00:00' AS created_at
FROM (SELECT *, CASE WHEN check_name IN ('negative_amount', 'null_spike_amount', 'duplicate_records', 'bad_record_ratio', 'pipeline_failure_rate')
         THEN 'Found ' || format('{:,}', bad_record_count) || ' records failing ' || check_name || ' (' || printf('%.2f', observed_value * 100) || '% of rows).'
         ELSE 'Found ' || format('{:,}', bad_record_count) || ' records failing ' || check_name || '.' END AS details,
       md5(dataset_name || '|' || check_name || '|' || '2026-06-01 00:00:00') AS result_id,
       TIMESTAMP '2026-06-01 00:00:00' AS run_timestamp, DATE '2026-06-01' AS run_date
FROM (SELECT * FROM (WITH c AS (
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
) t) o UNION ALL SELECT * FROM (WITH runs AS (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(start_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(start_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS start_time_p FROM pipeline_logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, pipeline_name ASC NULLS LAST, region ASC NULLS LAST, status ASC NULLS LAST, start_time ASC NULLS LAST, end_time ASC NULLS LAST, duration_seconds ASC NULLS LAST, records_processed ASC NULLS LAST, error_message ASC NULLS LAST, trigger_type ASC NULLS LAST) AS rn
  FROM parsed WHERE start_time_p IS NOT NULL AND run_id IS NOT NULL AND pipeline_name IS NOT NULL
)
SELECT run_id, lower(trim(pipeline_name, ' ')) AS pipeline_name, lower(trim(region, ' ')) AS region,
       lower(trim(status, ' ')) AS status, start_time_p AS start_time, CASE WHEN regexp_full_match(trim(end_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(end_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS end_time,
       CAST(duration_seconds AS INTEGER) AS duration_seconds, CAST(records_processed AS BIGINT) AS records_processed,
       lower(trim(error_message, ' ')) AS error_message, lower(trim(trigger_type, ' ')) AS trigger_type,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1),
l AS (SELECT pipeline_name, max(start_time) AS latest FROM runs GROUP BY 1),
c AS (
  SELECT count(*) AS rows, count(*) FILTER (WHERE status = 'failed') AS failed,
         count(*) FILTER (WHERE error_message = 'row_count_anomaly_detected') AS anomaly,
         count(*) FILTER (WHERE error_message IN ('null_spike_detected', 'minor_null_spike_detected')) AS spike,
         count(*) FILTER (WHERE error_message IN ('schema_mismatch_detected', 'missing_required_column')) AS drift,
         (SELECT count(*) FROM l WHERE epoch((SELECT max(latest) FROM l)) - epoch(latest) > 6 * 3600) AS stale,
         0 AS missing
  FROM runs)
SELECT 'pipeline_logs' AS dataset_name, * FROM (
SELECT 'pipeline_failure_rate' AS check_name, CASE WHEN (CASE WHEN rows > 0 THEN failed / rows ELSE 0.0 END) > 0.15 THEN 'fail' WHEN (CASE WHEN rows > 0 THEN failed / rows ELSE 0.0 END) > 0.05 THEN 'warn' ELSE 'pass' END AS status, round((CASE WHEN rows > 0 THEN failed / rows ELSE 0.0 END), 6) AS observed_value, 0.15::DOUBLE AS threshold, CAST(failed AS BIGINT) AS bad_record_count, CASE WHEN (CASE WHEN rows > 0 THEN failed / rows ELSE 0.0 END) > 0.15 THEN 'critical' WHEN (CASE WHEN rows > 0 THEN failed / rows ELSE 0.0 END) > 0.05 THEN 'high' ELSE 'none' END AS severity FROM c
UNION ALL
SELECT 'row_count_anomaly' AS check_name, CASE WHEN anomaly > 100 THEN 'fail' WHEN anomaly > 0 THEN 'warn' ELSE 'pass' END AS status, CAST(anomaly AS DOUBLE) AS observed_value, 100.0::DOUBLE AS threshold, CAST(anomaly AS BIGINT) AS bad_record_count, CASE WHEN anomaly > 100 THEN 'high' WHEN anomaly > 0 THEN 'medium' ELSE 'none' END AS severity FROM c
UNION ALL
SELECT 'null_spike_pipeline' AS check_name, CASE WHEN spike > 100 THEN 'fail' WHEN spike > 0 THEN 'warn' ELSE 'pass' END AS status, CAST(spike AS DOUBLE) AS observed_value, 100.0::DOUBLE AS threshold, CAST(spike AS BIGINT) AS bad_record_count, CASE WHEN spike > 100 THEN 'high' WHEN spike > 0 THEN 'medium' ELSE 'none' END AS severity FROM c
UNION ALL
SELECT 'schema_drift' AS check_name, CASE WHEN missing > 0 THEN 'fail' WHEN drift > 50 THEN 'fail' WHEN drift > 0 THEN 'warn' ELSE 'pass' END AS status, CAST(drift + missing AS DOUBLE) AS observed_value, 0.0::DOUBLE AS threshold, CAST(drift + missing AS BIGINT) AS bad_record_count, CASE WHEN missing > 0 THEN 'critical' WHEN drift > 50 THEN 'high' WHEN drift > 0 THEN 'medium' ELSE 'none' END AS severity FROM c
UNION ALL
SELECT 'freshness_failure' AS check_name, CASE WHEN stale > 0 THEN 'fail' ELSE 'pass' END AS status, CAST(stale AS DOUBLE) AS observed_value, 0.0::DOUBLE AS threshold, CAST(stale AS BIGINT) AS bad_record_count, CASE WHEN stale > 0 THEN 'high' ELSE 'none' END AS severity FROM c
) t) r) c) q WHERE status IN ('fail', 'warn')) c) x) AS row_count
UNION ALL
SELECT 'flag' AS stage, 'model_security_logs' AS table_name, (SELECT count(*) FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') x) AS row_count
UNION ALL
SELECT 'flag' AS stage, 'model_admin_events' AS table_name, (SELECT count(*) FROM (SELECT *, coalesce(action = 'config_change', false) AS is_config_change,
       coalesce(action = 'privilege_escalation', false) AS is_escalation,
       coalesce(action = 'user_deletion', false) AS is_user_deletion
FROM (SELECT admin_event_id, admin_user, action, target_service, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
FROM admin_events WHERE admin_event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') x) AS row_count
UNION ALL
SELECT 'flag' AS stage, 'gold_data_quality_results' AS table_name, (SELECT count(*) FROM (SELECT order_id, amount, currency, created_at,
       CASE WHEN amount <= 0 THEN 'negative_amount' WHEN amount > 10000 THEN 'suspicious_amount' ELSE 'ok' END AS quality_flag,
       TIMESTAMP '2026-06-01 00:00:00' AS checked_at
FROM (SELECT * FROM (SELECT order_id, customer_id, service_name, order_status,
       CAST(amount AS DECIMAL(18,2)) AS amount, upper(currency) AS currency, region,
       CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS created_at, CASE WHEN regexp_full_match(trim(updated_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(updated_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS updated_at,
       payment_method, is_priority_order
FROM order_feed WHERE order_id IS NOT NULL) s
WHERE created_at IS NOT NULL AND created_at >= TIMESTAMP '2020-01-01 00:00:00' AND created_at <= TIMESTAMP '2026-06-01 00:00:00'
  AND currency IN ('USD', 'EUR', 'GBP', 'INR') AND amount > 0 AND order_id IS NOT NULL) v) x) AS row_count
UNION ALL
SELECT 'flag' AS stage, 'gold_security_alerts' AS table_name, (SELECT count(*) FROM (SELECT *, TIMESTAMP '2026-06-01 00:00:00' AS alert_generated_at FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f
WHERE is_brute_force OR is_escalation OR is_impossible_travel OR is_large_export OR is_token_rotation) x) AS row_count
UNION ALL
SELECT 'flag' AS stage, 'gold_incident_summary' AS table_name, (SELECT count(*) FROM (SELECT date_trunc('hour', event_time) AS incident_hour, region, count(*) AS total_events,
       count(*) FILTER (WHERE is_brute_force) AS brute_force_count,
       count(*) FILTER (WHERE is_escalation) AS escalation_count,
       count(*) FILTER (WHERE is_impossible_travel) AS impossible_travel_count,
       count(*) FILTER (WHERE is_large_export) AS large_export_count,
       TIMESTAMP '2026-06-01 00:00:00' AS summary_generated_at
FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f GROUP BY 1, 2) x) AS row_count
UNION ALL
SELECT 'quarantine' AS stage, 'accepted_orders' AS table_name, (SELECT count(*) FROM (SELECT * FROM (WITH o AS (SELECT *, CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS c FROM order_feed)
SELECT order_id, source_file, (landed_at AT TIME ZONE 'UTC') AS landed_at,
       list_filter([
         CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
         CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
         CASE WHEN c IS NULL THEN 'invalid_created_at' END,
         CASE WHEN c IS NOT NULL AND (c < TIMESTAMP '2020-01-01 00:00:00' OR c > TIMESTAMP '2026-06-01 00:00:00') THEN 'created_at_out_of_range' END,
         CASE WHEN amount IS NULL THEN 'missing_amount' END,
         CASE WHEN amount <= 0 THEN 'non_positive_amount' END,
         CASE WHEN currency IS NULL OR upper(trim(currency, ' ')) NOT IN ('USD', 'EUR', 'GBP', 'INR') THEN 'invalid_currency' END
       ], lambda x: x IS NOT NULL) AS failed_rules,
       len(list_filter([
         CASE WHEN order_id IS NULL THEN 1 END, CASE WHEN customer_id IS NULL THEN 1 END, CASE WHEN c IS NULL THEN 1 END,
         CASE WHEN c IS NOT NULL AND (c < TIMESTAMP '2020-01-01 00:00:00' OR c > TIMESTAMP '2026-06-01 00:00:00') THEN 1 END, CASE WHEN amount IS NULL THEN 1 END,
         CASE WHEN amount <= 0 THEN 1 END,
         CASE WHEN currency IS NULL OR upper(trim(currency, ' ')) NOT IN ('USD', 'EUR', 'GBP', 'INR') THEN 1 END
       ], lambda x: x IS NOT NULL)) > 0 AS quarantined
FROM o) q WHERE NOT quarantined) x) AS row_count
UNION ALL
SELECT 'quarantine' AS stage, 'quarantined_orders' AS table_name, (SELECT count(*) FROM (SELECT * FROM (WITH o AS (SELECT *, CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS c FROM order_feed)
SELECT order_id, source_file, (landed_at AT TIME ZONE 'UTC') AS landed_at,
       list_filter([
         CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
         CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
         CASE WHEN c IS NULL THEN 'invalid_created_at' END,
         CASE WHEN c IS NOT NULL AND (c < TIMESTAMP '2020-01-01 00:00:00' OR c > TIMESTAMP '2026-06-01 00:00:00') THEN 'created_at_out_of_range' END,
         CASE WHEN amount IS NULL THEN 'missing_amount' END,
         CASE WHEN amount <= 0 THEN 'non_positive_amount' END,
         CASE WHEN currency IS NULL OR upper(trim(currency, ' ')) NOT IN ('USD', 'EUR', 'GBP', 'INR') THEN 'invalid_currency' END
       ], lambda x: x IS NOT NULL) AS failed_rules,
       len(list_filter([
         CASE WHEN order_id IS NULL THEN 1 END, CASE WHEN customer_id IS NULL THEN 1 END, CASE WHEN c IS NULL THEN 1 END,
         CASE WHEN c IS NOT NULL AND (c < TIMESTAMP '2020-01-01 00:00:00' OR c > TIMESTAMP '2026-06-01 00:00:00') THEN 1 END, CASE WHEN amount IS NULL THEN 1 END,
         CASE WHEN amount <= 0 THEN 1 END,
         CASE WHEN currency IS NULL OR upper(trim(currency, ' ')) NOT IN ('USD', 'EUR', 'GBP', 'INR') THEN 1 END
       ], lambda x: x IS NOT NULL)) > 0 AS quarantined
FROM o) q WHERE quarantined) x) AS row_count
UNION ALL
SELECT 'detect' AS stage, 'alerts' AS table_name, (SELECT count(*) FROM (SELECT alert_id, alert_type, user_email, region, severity, confidence_score, description, event_count,
       first_seen, last_seen, detected_at FROM (SELECT 'BF_' || user_email || '_' || region AS alert_id, 'brute_force' AS alert_type, user_email, region AS region,
       'high' AS severity, 0.9::DOUBLE AS confidence_score, CAST(count(*) AS VARCHAR) || ' brute force login attempts against ' || coalesce(user_email, 'null') || ' in ' || coalesce(region, 'null') AS description,
       count(*) AS event_count, min(event_time) AS first_seen, max(event_time) AS last_seen,
       TIMESTAMP '2026-06-01 00:00:00' AS detected_at
FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f WHERE event_type = 'brute_force' GROUP BY user_email, region) t0
UNION ALL
SELECT alert_id, alert_type, user_email, region, severity, confidence_score, description, event_count,
       first_seen, last_seen, detected_at FROM (SELECT 'IT_' || user_email AS alert_id, 'impossible_travel' AS alert_type, user_email, 'multiple' AS region,
       'critical' AS severity, 0.95::DOUBLE AS confidence_score, 'Sign-ins of ' || coalesce(user_email, 'null') || ' from distant regions too close in time' AS description,
       count(*) AS event_count, min(event_time) AS first_seen, max(event_time) AS last_seen,
       TIMESTAMP '2026-06-01 00:00:00' AS detected_at
FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f WHERE event_type = 'impossible_travel' GROUP BY user_email) t1
UNION ALL
SELECT alert_id, alert_type, user_email, region, severity, confidence_score, description, event_count,
       first_seen, last_seen, detected_at FROM (SELECT 'PE_' || user_email || '_' || region AS alert_id, 'privilege_escalation' AS alert_type, user_email, region AS region,
       'critical' AS severity, 0.92::DOUBLE AS confidence_score, 'Privilege escalation by ' || coalesce(user_email, 'null') AS description,
       count(*) AS event_count, min(event_time) AS first_seen, max(event_time) AS last_seen,
       TIMESTAMP '2026-06-01 00:00:00' AS detected_at
FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f WHERE event_type = 'privilege_escalation' GROUP BY user_email, region) t2
UNION ALL
SELECT alert_id, alert_type, user_email, region, severity, confidence_score, description, event_count,
       first_seen, last_seen, detected_at FROM (SELECT 'LDE_' || user_email || '_' || region AS alert_id, 'large_data_export' AS alert_type, user_email, region AS region,
       'high' AS severity, 0.85::DOUBLE AS confidence_score, 'Large data export by ' || coalesce(user_email, 'null') AS description,
       count(*) AS event_count, min(event_time) AS first_seen, max(event_time) AS last_seen,
       TIMESTAMP '2026-06-01 00:00:00' AS detected_at
FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f WHERE event_type = 'large_data_export' GROUP BY user_email, region) t3
UNION ALL
SELECT alert_id, alert_type, user_email, region, severity, confidence_score, description, event_count,
       first_seen, last_seen, detected_at FROM (SELECT 'CC_' || admin_user || '_' || target_service AS alert_id, 'suspicious_config_change' AS alert_type,
       admin_user AS user_email, region, 'high' AS severity, 0.80::DOUBLE AS confidence_score,
       'Configuration of ' || coalesce(target_service, 'null') || ' changed by ' || coalesce(admin_user, 'null') AS description,
       count(*) AS event_count, min(event_time) AS first_seen, max(event_time) AS last_seen,
       TIMESTAMP '2026-06-01 00:00:00' AS detected_at, target_service
FROM (SELECT *, coalesce(action = 'config_change', false) AS is_config_change,
       coalesce(action = 'privilege_escalation', false) AS is_escalation,
       coalesce(action = 'user_deletion', false) AS is_user_deletion
FROM (SELECT admin_event_id, admin_user, action, target_service, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
FROM admin_events WHERE admin_event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') a WHERE action = 'config_changed' OR is_config_change
GROUP BY admin_user, target_service, region) t4) x) AS row_count
UNION ALL
SELECT 'correlate' AS stage, 'correlations' AS table_name, (SELECT count(*) FROM (SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
       error_message, security_event_id, security_event_type, security_event_at, involved_user,
       time_diff_minutes, confidence_score, recommendation, correlated_at FROM (WITH runs AS (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(start_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(start_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS start_time_p FROM pipeline_logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, pipeline_name ASC NULLS LAST, region ASC NULLS LAST, status ASC NULLS LAST, start_time ASC NULLS LAST, end_time ASC NULLS LAST, duration_seconds ASC NULLS LAST, records_processed ASC NULLS LAST, error_message ASC NULLS LAST, trigger_type ASC NULLS LAST) AS rn
  FROM parsed WHERE start_time_p IS NOT NULL AND run_id IS NOT NULL AND pipeline_name IS NOT NULL
)
SELECT run_id, lower(trim(pipeline_name, ' ')) AS pipeline_name, lower(trim(region, ' ')) AS region,
       lower(trim(status, ' ')) AS status, start_time_p AS start_time, CASE WHEN regexp_full_match(trim(end_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(end_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS end_time,
       CAST(duration_seconds AS INTEGER) AS duration_seconds, CAST(records_processed AS BIGINT) AS records_processed,
       lower(trim(error_message, ' ')) AS error_message, lower(trim(trigger_type, ' ')) AS trigger_type,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1),
changes AS (SELECT * FROM (SELECT *, coalesce(action = 'config_change', false) AS is_config_change,
       coalesce(action = 'privilege_escalation', false) AS is_escalation,
       coalesce(action = 'user_deletion', false) AS is_user_deletion
FROM (SELECT admin_event_id, admin_user, action, target_service, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
FROM admin_events WHERE admin_event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') a WHERE action = 'config_changed' OR is_config_change)
SELECT 'CORR1_' || r.run_id || '_' || c.admin_event_id AS correlation_id,
       'security_to_pipeline' AS correlation_type, r.run_id AS pipeline_run_id, r.pipeline_name,
       r.start_time AS pipeline_failed_at, r.error_message, c.admin_event_id AS security_event_id,
       c.action AS security_event_type, c.event_time AS security_event_at, c.admin_user AS involved_user,
       (epoch(r.start_time) - epoch(c.event_time)) / 60.0 AS time_diff_minutes,
       0.90::DOUBLE AS confidence_score,
       'Review the recent change to ' || coalesce(c.target_service, 'null') || ' made by ' || coalesce(c.admin_user, 'null') || ' before rerunning the job' AS recommendation,
       TIMESTAMP '2026-06-01 00:00:00' AS correlated_at
FROM runs r JOIN changes c
  ON epoch(r.start_time) - epoch(c.event_time) BETWEEN 0 AND 1800 AND contains(r.pipeline_name, regexp_extract(c.target_service, '(\w+)-pipeline', 0))
WHERE r.status = 'failed') a
UNION ALL SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
       error_message, security_event_id, security_event_type, security_event_at, involved_user,
       time_diff_minutes, confidence_score, recommendation, correlated_at FROM (WITH f AS (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00')
SELECT 'CORR2_' || e.event_id || '_' || t.event_id AS correlation_id, 'lateral_movement' AS correlation_type,
       NULL::VARCHAR AS pipeline_run_id, NULL::VARCHAR AS pipeline_name, NULL::TIMESTAMP AS pipeline_failed_at,
       NULL::VARCHAR AS error_message, e.event_id AS security_event_id,
       'privilege_escalation_then_token_rotation' AS security_event_type, e.event_time AS security_event_at,
       e.user_email AS involved_user, (epoch(t.event_time) - epoch(e.event_time)) / 60.0 AS time_diff_minutes,
       0.88::DOUBLE AS confidence_score,
       'Check the new rights and rotated tokens of ' || coalesce(e.user_email, 'null') AS recommendation,
       TIMESTAMP '2026-06-01 00:00:00' AS correlated_at
FROM f e JOIN f t ON e.user_email = t.user_email
  AND epoch(t.event_time) - epoch(e.event_time) BETWEEN 0 AND 600
WHERE e.event_type = 'privilege_escalation' AND t.event_type = 'api_token_rotation') b
UNION ALL SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
       error_message, security_event_id, security_event_type, security_event_at, involved_user,
       time_diff_minutes, confidence_score, recommendation, correlated_at FROM (WITH f AS (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00')
SELECT 'CORR3_' || x.event_id || '_' || t.event_id AS correlation_id, 'data_exfiltration' AS correlation_type,
       NULL::VARCHAR AS pipeline_run_id, NULL::VARCHAR AS pipeline_name, NULL::TIMESTAMP AS pipeline_failed_at,
       NULL::VARCHAR AS error_message, x.event_id AS security_event_id,
       'large_export_with_impossible_travel' AS security_event_type, x.event_time AS security_event_at,
       x.user_email AS involved_user, abs(epoch(x.event_time) - epoch(t.event_time)) / 60.0 AS time_diff_minutes,
       0.85::DOUBLE AS confidence_score,
       'Verify the data export made by ' || coalesce(x.user_email, 'null') || ' and the sign-in locations' AS recommendation,
       TIMESTAMP '2026-06-01 00:00:00' AS correlated_at
FROM f x JOIN f t ON abs(epoch(x.event_time) - epoch(t.event_time)) < 7200
WHERE x.event_type = 'large_data_export' AND t.event_type = 'impossible_travel') c) x) AS row_count
UNION ALL
SELECT 'correlate', 'correlations:' || correlation_type, count(*) FROM (SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
       error_message, security_event_id, security_event_type, security_event_at, involved_user,
       time_diff_minutes, confidence_score, recommendation, correlated_at FROM (WITH runs AS (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(start_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(start_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS start_time_p FROM pipeline_logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, pipeline_name ASC NULLS LAST, region ASC NULLS LAST, status ASC NULLS LAST, start_time ASC NULLS LAST, end_time ASC NULLS LAST, duration_seconds ASC NULLS LAST, records_processed ASC NULLS LAST, error_message ASC NULLS LAST, trigger_type ASC NULLS LAST) AS rn
  FROM parsed WHERE start_time_p IS NOT NULL AND run_id IS NOT NULL AND pipeline_name IS NOT NULL
)
SELECT run_id, lower(trim(pipeline_name, ' ')) AS pipeline_name, lower(trim(region, ' ')) AS region,
       lower(trim(status, ' ')) AS status, start_time_p AS start_time, CASE WHEN regexp_full_match(trim(end_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(end_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS end_time,
       CAST(duration_seconds AS INTEGER) AS duration_seconds, CAST(records_processed AS BIGINT) AS records_processed,
       lower(trim(error_message, ' ')) AS error_message, lower(trim(trigger_type, ' ')) AS trigger_type,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1),
changes AS (SELECT * FROM (SELECT *, coalesce(action = 'config_change', false) AS is_config_change,
       coalesce(action = 'privilege_escalation', false) AS is_escalation,
       coalesce(action = 'user_deletion', false) AS is_user_deletion
FROM (SELECT admin_event_id, admin_user, action, target_service, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
FROM admin_events WHERE admin_event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') a WHERE action = 'config_changed' OR is_config_change)
SELECT 'CORR1_' || r.run_id || '_' || c.admin_event_id AS correlation_id,
       'security_to_pipeline' AS correlation_type, r.run_id AS pipeline_run_id, r.pipeline_name,
       r.start_time AS pipeline_failed_at, r.error_message, c.admin_event_id AS security_event_id,
       c.action AS security_event_type, c.event_time AS security_event_at, c.admin_user AS involved_user,
       (epoch(r.start_time) - epoch(c.event_time)) / 60.0 AS time_diff_minutes,
       0.90::DOUBLE AS confidence_score,
       'Review the recent change to ' || coalesce(c.target_service, 'null') || ' made by ' || coalesce(c.admin_user, 'null') || ' before rerunning the job' AS recommendation,
       TIMESTAMP '2026-06-01 00:00:00' AS correlated_at
FROM runs r JOIN changes c
  ON epoch(r.start_time) - epoch(c.event_time) BETWEEN 0 AND 1800 AND contains(r.pipeline_name, regexp_extract(c.target_service, '(\w+)-pipeline', 0))
WHERE r.status = 'failed') a
UNION ALL SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
       error_message, security_event_id, security_event_type, security_event_at, involved_user,
       time_diff_minutes, confidence_score, recommendation, correlated_at FROM (WITH f AS (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00')
SELECT 'CORR2_' || e.event_id || '_' || t.event_id AS correlation_id, 'lateral_movement' AS correlation_type,
       NULL::VARCHAR AS pipeline_run_id, NULL::VARCHAR AS pipeline_name, NULL::TIMESTAMP AS pipeline_failed_at,
       NULL::VARCHAR AS error_message, e.event_id AS security_event_id,
       'privilege_escalation_then_token_rotation' AS security_event_type, e.event_time AS security_event_at,
       e.user_email AS involved_user, (epoch(t.event_time) - epoch(e.event_time)) / 60.0 AS time_diff_minutes,
       0.88::DOUBLE AS confidence_score,
       'Check the new rights and rotated tokens of ' || coalesce(e.user_email, 'null') AS recommendation,
       TIMESTAMP '2026-06-01 00:00:00' AS correlated_at
FROM f e JOIN f t ON e.user_email = t.user_email
  AND epoch(t.event_time) - epoch(e.event_time) BETWEEN 0 AND 600
WHERE e.event_type = 'privilege_escalation' AND t.event_type = 'api_token_rotation') b
UNION ALL SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
       error_message, security_event_id, security_event_type, security_event_at, involved_user,
       time_diff_minutes, confidence_score, recommendation, correlated_at FROM (WITH f AS (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00')
SELECT 'CORR3_' || x.event_id || '_' || t.event_id AS correlation_id, 'data_exfiltration' AS correlation_type,
       NULL::VARCHAR AS pipeline_run_id, NULL::VARCHAR AS pipeline_name, NULL::TIMESTAMP AS pipeline_failed_at,
       NULL::VARCHAR AS error_message, x.event_id AS security_event_id,
       'large_export_with_impossible_travel' AS security_event_type, x.event_time AS security_event_at,
       x.user_email AS involved_user, abs(epoch(x.event_time) - epoch(t.event_time)) / 60.0 AS time_diff_minutes,
       0.85::DOUBLE AS confidence_score,
       'Verify the data export made by ' || coalesce(x.user_email, 'null') || ' and the sign-in locations' AS recommendation,
       TIMESTAMP '2026-06-01 00:00:00' AS correlated_at
FROM f x JOIN f t ON abs(epoch(x.event_time) - epoch(t.event_time)) < 7200
WHERE x.event_type = 'large_data_export' AND t.event_type = 'impossible_travel') c) y GROUP BY correlation_type
UNION ALL
SELECT 'detect', 'alerts:all', count(*) FROM (SELECT alert_id, alert_type, user_email, region, severity, confidence_score, description, event_count,
       first_seen, last_seen, detected_at FROM (SELECT 'BF_' || user_email || '_' || region AS alert_id, 'brute_force' AS alert_type, user_email, region AS region,
       'high' AS severity, 0.9::DOUBLE AS confidence_score, CAST(count(*) AS VARCHAR) || ' brute force login attempts against ' || coalesce(user_email, 'null') || ' in ' || coalesce(region, 'null') AS description,
       count(*) AS event_count, min(event_time) AS first_seen, max(event_time) AS last_seen,
       TIMESTAMP '2026-06-01 00:00:00' AS detected_at
FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f WHERE event_type = 'brute_force' GROUP BY user_email, region) t0
UNION ALL
SELECT alert_id, alert_type, user_email, region, severity, confidence_score, description, event_count,
       first_seen, last_seen, detected_at FROM (SELECT 'IT_' || user_email AS alert_id, 'impossible_travel' AS alert_type, user_email, 'multiple' AS region,
       'critical' AS severity, 0.95::DOUBLE AS confidence_score, 'Sign-ins of ' || coalesce(user_email, 'null') || ' from distant regions too close in time' AS description,
       count(*) AS event_count, min(event_time) AS first_seen, max(event_time) AS last_seen,
       TIMESTAMP '2026-06-01 00:00:00' AS detected_at
FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f WHERE event_type = 'impossible_travel' GROUP BY user_email) t1
UNION ALL
SELECT alert_id, alert_type, user_email, region, severity, confidence_score, description, event_count,
       first_seen, last_seen, detected_at FROM (SELECT 'PE_' || user_email || '_' || region AS alert_id, 'privilege_escalation' AS alert_type, user_email, region AS region,
       'critical' AS severity, 0.92::DOUBLE AS confidence_score, 'Privilege escalation by ' || coalesce(user_email, 'null') AS description,
       count(*) AS event_count, min(event_time) AS first_seen, max(event_time) AS last_seen,
       TIMESTAMP '2026-06-01 00:00:00' AS detected_at
FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f WHERE event_type = 'privilege_escalation' GROUP BY user_email, region) t2
UNION ALL
SELECT alert_id, alert_type, user_email, region, severity, confidence_score, description, event_count,
       first_seen, last_seen, detected_at FROM (SELECT 'LDE_' || user_email || '_' || region AS alert_id, 'large_data_export' AS alert_type, user_email, region AS region,
       'high' AS severity, 0.85::DOUBLE AS confidence_score, 'Large data export by ' || coalesce(user_email, 'null') AS description,
       count(*) AS event_count, min(event_time) AS first_seen, max(event_time) AS last_seen,
       TIMESTAMP '2026-06-01 00:00:00' AS detected_at
FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f WHERE event_type = 'large_data_export' GROUP BY user_email, region) t3
UNION ALL
SELECT alert_id, alert_type, user_email, region, severity, confidence_score, description, event_count,
       first_seen, last_seen, detected_at FROM (SELECT 'CC_' || admin_user || '_' || target_service AS alert_id, 'suspicious_config_change' AS alert_type,
       admin_user AS user_email, region, 'high' AS severity, 0.80::DOUBLE AS confidence_score,
       'Configuration of ' || coalesce(target_service, 'null') || ' changed by ' || coalesce(admin_user, 'null') AS description,
       count(*) AS event_count, min(event_time) AS first_seen, max(event_time) AS last_seen,
       TIMESTAMP '2026-06-01 00:00:00' AS detected_at, target_service
FROM (SELECT *, coalesce(action = 'config_change', false) AS is_config_change,
       coalesce(action = 'privilege_escalation', false) AS is_escalation,
       coalesce(action = 'user_deletion', false) AS is_user_deletion
FROM (SELECT admin_event_id, admin_user, action, target_service, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
FROM admin_events WHERE admin_event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') a WHERE action = 'config_changed' OR is_config_change
GROUP BY admin_user, target_service, region) t4) z
