SELECT 'security_logs' AS table_name, count(*) AS record_count FROM security_logs
UNION ALL
SELECT 'order_feed' AS table_name, count(*) AS record_count FROM order_feed
UNION ALL
SELECT 'pipeline_logs' AS table_name, count(*) AS record_count FROM pipeline_logs
UNION ALL
SELECT 'admin_events' AS table_name, count(*) AS record_count FROM admin_events
UNION ALL
SELECT 'api_token_events' AS table_name, count(*) AS record_count FROM api_token_events
UNION ALL
SELECT 'warehouse_exports' AS table_name, count(*) AS record_count FROM warehouse_exports
UNION ALL
SELECT 'query_history' AS table_name, count(*) AS record_count FROM query_history
UNION ALL
SELECT 'playbooks' AS table_name, count(*) AS record_count FROM playbooks
