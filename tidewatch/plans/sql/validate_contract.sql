SELECT dataset, "check", column_name, failures, CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status FROM (
SELECT 'order_feed' AS dataset, 'type' AS "check", 'order_id' AS column_name, CAST((SELECT CASE WHEN CASE typeof(order_id) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM order_feed LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'type' AS "check", 'customer_id' AS column_name, CAST((SELECT CASE WHEN CASE typeof(customer_id) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM order_feed LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'type' AS "check", 'amount' AS column_name, CAST((SELECT CASE WHEN CASE typeof(amount) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'double' THEN 0 ELSE 1 END FROM order_feed LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'type' AS "check", 'currency' AS column_name, CAST((SELECT CASE WHEN CASE typeof(currency) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM order_feed LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'type' AS "check", 'created_at' AS column_name, CAST((SELECT CASE WHEN CASE typeof(created_at) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM order_feed LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'type' AS "check", 'landed_at' AS column_name, CAST((SELECT CASE WHEN CASE typeof(landed_at) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'timestamp' THEN 0 ELSE 1 END FROM order_feed LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'required' AS "check", 'order_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE order_id IS NULL) FROM order_feed) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'required' AS "check", 'customer_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM order_feed) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'required' AS "check", 'created_at' AS column_name, CAST((SELECT count(*) FILTER (WHERE created_at IS NULL) FROM order_feed) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'allowed_values' AS "check", 'currency' AS column_name, CAST((SELECT count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'GBP', 'INR')) FROM order_feed) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'constraint' AS "check", 'amount_positive' AS column_name, CAST((SELECT count(*) FILTER (WHERE NOT coalesce(amount > 0, true)) FROM order_feed) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'constraint' AS "check", 'created_at_is_time' AS column_name, CAST((SELECT count(*) FILTER (WHERE NOT coalesce(created_at IS NULL OR trim(created_at, ' ') SIMILAR TO '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$', true)) FROM order_feed) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'freshness' AS "check", 'landed_at' AS column_name, CAST((SELECT CASE WHEN max(landed_at) IS NULL OR (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(max(landed_at AT TIME ZONE 'UTC'))) / 3600.0 > 24 THEN 1 ELSE 0 END FROM order_feed) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'min_rows' AS "check", '*' AS column_name, CAST((SELECT CASE WHEN count(*) < 100 THEN 1 ELSE 0 END FROM order_feed) AS BIGINT) AS failures
UNION ALL
SELECT 'order_feed' AS dataset, 'unique' AS "check", 'order_id' AS column_name, CAST((SELECT count(*) FROM (SELECT order_id FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'type' AS "check", 'event_id' AS column_name, CAST((SELECT CASE WHEN CASE typeof(event_id) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM security_logs LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'type' AS "check", 'user_email' AS column_name, CAST((SELECT CASE WHEN CASE typeof(user_email) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM security_logs LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'type' AS "check", 'source_ip' AS column_name, CAST((SELECT CASE WHEN CASE typeof(source_ip) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM security_logs LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'type' AS "check", 'event_time' AS column_name, CAST((SELECT CASE WHEN CASE typeof(event_time) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM security_logs LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'type' AS "check", 'risk_score' AS column_name, CAST((SELECT CASE WHEN CASE typeof(risk_score) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'int' THEN 0 ELSE 1 END FROM security_logs LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'type' AS "check", 'landed_at' AS column_name, CAST((SELECT CASE WHEN CASE typeof(landed_at) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'timestamp' THEN 0 ELSE 1 END FROM security_logs LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'required' AS "check", 'event_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE event_id IS NULL) FROM security_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'required' AS "check", 'user_email' AS column_name, CAST((SELECT count(*) FILTER (WHERE user_email IS NULL) FROM security_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'required' AS "check", 'source_ip' AS column_name, CAST((SELECT count(*) FILTER (WHERE source_ip IS NULL) FROM security_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'required' AS "check", 'event_time' AS column_name, CAST((SELECT count(*) FILTER (WHERE event_time IS NULL) FROM security_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'allowed_values' AS "check", 'region' AS column_name, CAST((SELECT count(*) FILTER (WHERE region IS NOT NULL AND region NOT IN ('us-east-1', 'us-west-2', 'eu-west-1', 'ap-south-1')) FROM security_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'constraint' AS "check", 'risk_score_range' AS column_name, CAST((SELECT count(*) FILTER (WHERE NOT coalesce(risk_score BETWEEN 0 AND 100, true)) FROM security_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'freshness' AS "check", 'landed_at' AS column_name, CAST((SELECT CASE WHEN max(landed_at) IS NULL OR (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(max(landed_at AT TIME ZONE 'UTC'))) / 3600.0 > 6 THEN 1 ELSE 0 END FROM security_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'min_rows' AS "check", '*' AS column_name, CAST((SELECT CASE WHEN count(*) < 100 THEN 1 ELSE 0 END FROM security_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'security_logs' AS dataset, 'unique' AS "check", 'event_id' AS column_name, CAST((SELECT count(*) FROM (SELECT event_id FROM security_logs WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
SELECT 'admin_events' AS dataset, 'type' AS "check", 'admin_event_id' AS column_name, CAST((SELECT CASE WHEN CASE typeof(admin_event_id) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM admin_events LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'admin_events' AS dataset, 'type' AS "check", 'admin_user' AS column_name, CAST((SELECT CASE WHEN CASE typeof(admin_user) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM admin_events LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'admin_events' AS dataset, 'type' AS "check", 'action' AS column_name, CAST((SELECT CASE WHEN CASE typeof(action) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM admin_events LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'admin_events' AS dataset, 'type' AS "check", 'event_time' AS column_name, CAST((SELECT CASE WHEN CASE typeof(event_time) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM admin_events LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'admin_events' AS dataset, 'type' AS "check", 'landed_at' AS column_name, CAST((SELECT CASE WHEN CASE typeof(landed_at) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'timestamp' THEN 0 ELSE 1 END FROM admin_events LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'admin_events' AS dataset, 'required' AS "check", 'admin_event_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE admin_event_id IS NULL) FROM admin_events) AS BIGINT) AS failures
UNION ALL
SELECT 'admin_events' AS dataset, 'required' AS "check", 'admin_user' AS column_name, CAST((SELECT count(*) FILTER (WHERE admin_user IS NULL) FROM admin_events) AS BIGINT) AS failures
UNION ALL
SELECT 'admin_events' AS dataset, 'required' AS "check", 'action' AS column_name, CAST((SELECT count(*) FILTER (WHERE action IS NULL) FROM admin_events) AS BIGINT) AS failures
UNION ALL
SELECT 'admin_events' AS dataset, 'allowed_values' AS "check", 'risk_level' AS column_name, CAST((SELECT count(*) FILTER (WHERE risk_level IS NOT NULL AND risk_level NOT IN ('low', 'medium', 'high', 'critical')) FROM admin_events) AS BIGINT) AS failures
UNION ALL
SELECT 'admin_events' AS dataset, 'freshness' AS "check", 'landed_at' AS column_name, CAST((SELECT CASE WHEN max(landed_at) IS NULL OR (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(max(landed_at AT TIME ZONE 'UTC'))) / 3600.0 > 12 THEN 1 ELSE 0 END FROM admin_events) AS BIGINT) AS failures
UNION ALL
SELECT 'admin_events' AS dataset, 'min_rows' AS "check", '*' AS column_name, CAST((SELECT CASE WHEN count(*) < 10 THEN 1 ELSE 0 END FROM admin_events) AS BIGINT) AS failures
UNION ALL
SELECT 'admin_events' AS dataset, 'unique' AS "check", 'admin_event_id' AS column_name, CAST((SELECT count(*) FROM (SELECT admin_event_id FROM admin_events WHERE admin_event_id IS NOT NULL GROUP BY admin_event_id HAVING count(*) > 1) u) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'type' AS "check", 'run_id' AS column_name, CAST((SELECT CASE WHEN CASE typeof(run_id) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM pipeline_logs LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'type' AS "check", 'pipeline_name' AS column_name, CAST((SELECT CASE WHEN CASE typeof(pipeline_name) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM pipeline_logs LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'type' AS "check", 'status' AS column_name, CAST((SELECT CASE WHEN CASE typeof(status) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM pipeline_logs LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'type' AS "check", 'start_time' AS column_name, CAST((SELECT CASE WHEN CASE typeof(start_time) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'string' THEN 0 ELSE 1 END FROM pipeline_logs LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'type' AS "check", 'duration_seconds' AS column_name, CAST((SELECT CASE WHEN CASE typeof(duration_seconds) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'int' THEN 0 ELSE 1 END FROM pipeline_logs LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'type' AS "check", 'records_processed' AS column_name, CAST((SELECT CASE WHEN CASE typeof(records_processed) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'bigint' THEN 0 ELSE 1 END FROM pipeline_logs LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'type' AS "check", 'landed_at' AS column_name, CAST((SELECT CASE WHEN CASE typeof(landed_at) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' END = 'timestamp' THEN 0 ELSE 1 END FROM pipeline_logs LIMIT 1) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'required' AS "check", 'run_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE run_id IS NULL) FROM pipeline_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'required' AS "check", 'pipeline_name' AS column_name, CAST((SELECT count(*) FILTER (WHERE pipeline_name IS NULL) FROM pipeline_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'required' AS "check", 'start_time' AS column_name, CAST((SELECT count(*) FILTER (WHERE start_time IS NULL) FROM pipeline_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'allowed_values' AS "check", 'status' AS column_name, CAST((SELECT count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('success', 'failed', 'warning')) FROM pipeline_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'constraint' AS "check", 'duration_non_negative' AS column_name, CAST((SELECT count(*) FILTER (WHERE NOT coalesce(duration_seconds >= 0, true)) FROM pipeline_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'freshness' AS "check", 'landed_at' AS column_name, CAST((SELECT CASE WHEN max(landed_at) IS NULL OR (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(max(landed_at AT TIME ZONE 'UTC'))) / 3600.0 > 6 THEN 1 ELSE 0 END FROM pipeline_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'min_rows' AS "check", '*' AS column_name, CAST((SELECT CASE WHEN count(*) < 100 THEN 1 ELSE 0 END FROM pipeline_logs) AS BIGINT) AS failures
UNION ALL
SELECT 'pipeline_logs' AS dataset, 'unique' AS "check", 'run_id' AS column_name, CAST((SELECT count(*) FROM (SELECT run_id FROM pipeline_logs WHERE run_id IS NOT NULL GROUP BY run_id HAVING count(*) > 1) u) AS BIGINT) AS failures
) t
