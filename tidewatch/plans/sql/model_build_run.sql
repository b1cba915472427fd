WITH r AS (
  SELECT 'silver' AS stage, 'valid_orders' AS table_name, (SELECT count(*) FROM (SELECT * FROM (SELECT order_id, customer_id, service_name, order_status,
       CAST(amount AS DECIMAL(18,2)) AS amount, upper(currency) AS currency, region,
       CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS created_at, CASE WHEN regexp_full_match(trim(updated_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(updated_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS updated_at,
       payment_method, is_priority_order
FROM order_feed WHERE order_id IS NOT NULL) s
WHERE created_at IS NOT NULL AND created_at >= TIMESTAMP '2020-01-01 00:00:00' AND created_at <= TIMESTAMP '2026-06-01 00:00:00'
  AND currency IN ('USD', 'EUR', 'GBP', 'INR') AND amount > 0 AND order_id IS NOT NULL) a) AS row_count
  UNION ALL SELECT 'silver', 'flag_security_logs', (SELECT count(*) FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') b)
  UNION ALL SELECT 'silver', 'flag_admin_events', (SELECT count(*) FROM (SELECT *, coalesce(action = 'config_change', false) AS is_config_change,
       coalesce(action = 'privilege_escalation', false) AS is_escalation,
       coalesce(action = 'user_deletion', false) AS is_user_deletion
FROM (SELECT admin_event_id, admin_user, action, target_service, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
FROM admin_events WHERE admin_event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') c)
  UNION ALL SELECT 'gold', 'order_quality_flags', (SELECT count(*) FROM (SELECT order_id, amount, currency, created_at,
       CASE WHEN amount <= 0 THEN 'negative_amount' WHEN amount > 10000 THEN 'suspicious_amount' ELSE 'ok' END AS quality_flag,
       TIMESTAMP '2026-06-01 00:00:00' AS checked_at
FROM (SELECT * FROM (SELECT order_id, customer_id, service_name, order_status,
       CAST(amount AS DECIMAL(18,2)) AS amount, upper(currency) AS currency, region,
       CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS created_at, CASE WHEN regexp_full_match(trim(updated_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(updated_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS updated_at,
       payment_method, is_priority_order
FROM order_feed WHERE order_id IS NOT NULL) s
WHERE created_at IS NOT NULL AND created_at >= TIMESTAMP '2020-01-01 00:00:00' AND created_at <= TIMESTAMP '2026-06-01 00:00:00'
  AND currency IN ('USD', 'EUR', 'GBP', 'INR') AND amount > 0 AND order_id IS NOT NULL) v) d)
  UNION ALL SELECT 'gold', 'security_alert_events', (SELECT count(*) FROM (SELECT *, TIMESTAMP '2026-06-01 00:00:00' AS alert_generated_at FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f
WHERE is_brute_force OR is_escalation OR is_impossible_travel OR is_large_export OR is_token_rotation) e)
  UNION ALL SELECT 'gold', 'hourly_incident_summary', (SELECT count(*) FROM (SELECT date_trunc('hour', event_time) AS incident_hour, region, count(*) AS total_events,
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
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f GROUP BY 1, 2) f)
  UNION ALL SELECT 'gold', 'correlation_records', (SELECT count(*) FROM (SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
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
WHERE x.event_type = 'large_data_export' AND t.event_type = 'impossible_travel') c) g)
  UNION ALL SELECT 'snapshot', 'incident_status_snapshot', (SELECT count(*) FROM (SELECT event_id, event_type, user_email, source_ip, region, event_time, success,
       is_brute_force, is_escalation, is_impossible_travel, is_large_export, is_token_rotation
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST,
        event_type ASC NULLS LAST, user_email ASC NULLS LAST, source_ip ASC NULLS LAST, region ASC NULLS LAST,
        event_time ASC NULLS LAST, success ASC NULLS LAST, risk_score ASC NULLS LAST, device_type ASC NULLS LAST) AS rn
      FROM (SELECT event_id, event_type, user_email, source_ip, region, CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
                   CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success,
                   risk_score, device_type, source_file, landed_at,
                   coalesce(event_type = 'brute_force', false) AS is_brute_force,
                   coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
                   coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
                   coalesce(event_type = 'large_data_export', false) AS is_large_export,
                   coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
            FROM security_logs WHERE (landed_at AT TIME ZONE 'UTC') <= TIMESTAMP '2026-06-01 00:00:00' AND event_id IS NOT NULL) s
      WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') k
WHERE rn = 1) h)
)
SELECT stage, table_name, row_count FROM r
UNION ALL
-- The report has a row for each of the fourteen declared assertions.
SELECT 'assert', 'assertion_report', 14
UNION ALL
SELECT 'assert' AS stage, model || '.' || column_name || '.' || test AS table_name, failures AS row_count
FROM (WITH v AS (SELECT * FROM (SELECT order_id, customer_id, service_name, order_status,
       CAST(amount AS DECIMAL(18,2)) AS amount, upper(currency) AS currency, region,
       CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS created_at, CASE WHEN regexp_full_match(trim(updated_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(updated_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS updated_at,
       payment_method, is_priority_order
FROM order_feed WHERE order_id IS NOT NULL) s
WHERE created_at IS NOT NULL AND created_at >= TIMESTAMP '2020-01-01 00:00:00' AND created_at <= TIMESTAMP '2026-06-01 00:00:00'
  AND currency IN ('USD', 'EUR', 'GBP', 'INR') AND amount > 0 AND order_id IS NOT NULL), f AS (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00'), a AS (SELECT *, coalesce(action = 'config_change', false) AS is_config_change,
       coalesce(action = 'privilege_escalation', false) AS is_escalation,
       coalesce(action = 'user_deletion', false) AS is_user_deletion
FROM (SELECT admin_event_id, admin_user, action, target_service, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
FROM admin_events WHERE admin_event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00'), e AS (SELECT *, TIMESTAMP '2026-06-01 00:00:00' AS alert_generated_at FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f
WHERE is_brute_force OR is_escalation OR is_impossible_travel OR is_large_export OR is_token_rotation), c AS (SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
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
WHERE x.event_type = 'large_data_export' AND t.event_type = 'impossible_travel') c),
r AS (
  SELECT 'valid_orders' AS model, 'order_id' AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT order_id FROM v WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
  SELECT 'valid_orders' AS model, 'order_id' AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM v WHERE order_id IS NULL) AS BIGINT) AS failures
UNION ALL
  SELECT 'valid_orders' AS model, 'amount' AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM v WHERE amount IS NULL) AS BIGINT) AS failures
UNION ALL
  SELECT 'valid_orders' AS model, 'currency' AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM v WHERE currency IS NULL) AS BIGINT) AS failures
UNION ALL
  SELECT 'valid_orders' AS model, 'created_at' AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM v WHERE created_at IS NULL) AS BIGINT) AS failures
UNION ALL
  SELECT 'valid_orders' AS model, 'currency' AS column_name, 'accepted_values' AS test, CAST((SELECT count(DISTINCT currency) FROM v WHERE currency NOT IN ('USD', 'EUR', 'GBP', 'INR')) AS BIGINT) AS failures
UNION ALL
  SELECT 'valid_orders' AS model, '*' AS column_name, 'min_row_count' AS test, CAST((SELECT CASE WHEN count(*) < 100 THEN 1 ELSE 0 END FROM v) AS BIGINT) AS failures
UNION ALL
  SELECT 'flag_security_logs' AS model, 'event_id' AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT event_id FROM f WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
  SELECT 'flag_security_logs' AS model, 'event_id' AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM f WHERE event_id IS NULL) AS BIGINT) AS failures
UNION ALL
  SELECT 'flag_security_logs' AS model, 'user_email' AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM f WHERE user_email IS NULL) AS BIGINT) AS failures
UNION ALL
  SELECT 'flag_admin_events' AS model, 'admin_event_id' AS column_name, 'unique' AS test, CAST((SELECT count(*) FROM (SELECT admin_event_id FROM a WHERE admin_event_id IS NOT NULL GROUP BY admin_event_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
  SELECT 'flag_admin_events' AS model, 'admin_event_id' AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM a WHERE admin_event_id IS NULL) AS BIGINT) AS failures
UNION ALL
  SELECT 'security_alert_events' AS model, 'event_id' AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM e WHERE event_id IS NULL) AS BIGINT) AS failures
UNION ALL
  SELECT 'correlation_records' AS model, 'confidence_score' AS column_name, 'not_null' AS test, CAST((SELECT count(*) FROM c WHERE confidence_score IS NULL) AS BIGINT) AS failures)
SELECT model, column_name, test, failures, CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status FROM r) ar WHERE failures > 0
