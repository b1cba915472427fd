SELECT dataset_name, rule_failed, bad_record_count, TIMESTAMP '2026-06-01 00:00:00' AS summary_created_at, DATE '2026-06-01' AS summary_created_date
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
) t
