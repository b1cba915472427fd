SELECT 'CHECK_INCIDENT_' || md5(dataset_name || '|' || check_name || '|' || '2026-06-01 00:00:00') AS event_id,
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
) t) r) c) q WHERE status IN ('fail', 'warn')
