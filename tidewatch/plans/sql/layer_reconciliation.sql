SELECT dataset_name, bronze_count, silver_count, bronze_count - silver_count AS records_removed FROM (
SELECT 'orders' AS dataset_name, count(*) AS bronze_count, count(DISTINCT order_id) FILTER (WHERE CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL) AS silver_count FROM order_feed
UNION ALL
SELECT 'security_logs' AS dataset_name, count(*) AS bronze_count, count(DISTINCT event_id) FILTER (WHERE CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NOT NULL AND event_id IS NOT NULL AND user_email IS NOT NULL AND source_ip IS NOT NULL) AS silver_count FROM security_logs
UNION ALL
SELECT 'admin_events' AS dataset_name, count(*) AS bronze_count, count(DISTINCT admin_event_id) FILTER (WHERE CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NOT NULL AND admin_event_id IS NOT NULL AND admin_user IS NOT NULL AND action IS NOT NULL) AS silver_count FROM admin_events
UNION ALL
SELECT 'pipeline_logs' AS dataset_name, count(*) AS bronze_count, count(DISTINCT run_id) FILTER (WHERE CASE WHEN regexp_full_match(trim(start_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(start_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END IS NOT NULL AND run_id IS NOT NULL AND pipeline_name IS NOT NULL) AS silver_count FROM pipeline_logs
) t
