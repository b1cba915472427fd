SELECT 'orders' AS dataset_name, count(*) AS record_count, min((landed_at AT TIME ZONE 'UTC')) AS first_ingested_at, max((landed_at AT TIME ZONE 'UTC')) AS last_ingested_at, count(DISTINCT source_file) AS source_file_count FROM order_feed
UNION ALL
SELECT 'security_logs' AS dataset_name, count(*) AS record_count, min((landed_at AT TIME ZONE 'UTC')) AS first_ingested_at, max((landed_at AT TIME ZONE 'UTC')) AS last_ingested_at, count(DISTINCT source_file) AS source_file_count FROM security_logs
UNION ALL
SELECT 'admin_events' AS dataset_name, count(*) AS record_count, min((landed_at AT TIME ZONE 'UTC')) AS first_ingested_at, max((landed_at AT TIME ZONE 'UTC')) AS last_ingested_at, count(DISTINCT source_file) AS source_file_count FROM admin_events
UNION ALL
SELECT 'pipeline_logs' AS dataset_name, count(*) AS record_count, min((landed_at AT TIME ZONE 'UTC')) AS first_ingested_at, max((landed_at AT TIME ZONE 'UTC')) AS last_ingested_at, count(DISTINCT source_file) AS source_file_count FROM pipeline_logs
