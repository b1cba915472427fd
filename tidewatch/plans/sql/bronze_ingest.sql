SELECT 'orders' AS dataset_name, CAST(order_id AS VARCHAR) AS record_key, source_file, (landed_at AT TIME ZONE 'UTC') AS landed_at, TIMESTAMP '2026-06-01 00:00:00' AS ingestion_timestamp, DATE '2026-06-01' AS bronze_load_date FROM order_feed
UNION ALL
SELECT 'security_logs' AS dataset_name, CAST(event_id AS VARCHAR) AS record_key, source_file, (landed_at AT TIME ZONE 'UTC') AS landed_at, TIMESTAMP '2026-06-01 00:00:00' AS ingestion_timestamp, DATE '2026-06-01' AS bronze_load_date FROM security_logs
UNION ALL
SELECT 'admin_events' AS dataset_name, CAST(admin_event_id AS VARCHAR) AS record_key, source_file, (landed_at AT TIME ZONE 'UTC') AS landed_at, TIMESTAMP '2026-06-01 00:00:00' AS ingestion_timestamp, DATE '2026-06-01' AS bronze_load_date FROM admin_events
UNION ALL
SELECT 'pipeline_logs' AS dataset_name, CAST(run_id AS VARCHAR) AS record_key, source_file, (landed_at AT TIME ZONE 'UTC') AS landed_at, TIMESTAMP '2026-06-01 00:00:00' AS ingestion_timestamp, DATE '2026-06-01' AS bronze_load_date FROM pipeline_logs
