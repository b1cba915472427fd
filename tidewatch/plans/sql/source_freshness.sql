SELECT 'orders' AS source_name, m AS max_loaded_at, (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(m)) / 3600.0 AS age_hours, 6 AS warn_after_hours, 24 AS error_after_hours,
  CASE WHEN m IS NULL THEN 'error' WHEN (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(m)) / 3600.0 > 24 THEN 'error' WHEN (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(m)) / 3600.0 > 6 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max((landed_at AT TIME ZONE 'UTC')) AS m FROM order_feed WHERE (landed_at AT TIME ZONE 'UTC') <= TIMESTAMP '2026-06-01 00:00:00') x
UNION ALL
SELECT 'security_logs' AS source_name, m AS max_loaded_at, (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(m)) / 3600.0 AS age_hours, 1 AS warn_after_hours, 6 AS error_after_hours,
  CASE WHEN m IS NULL THEN 'error' WHEN (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(m)) / 3600.0 > 6 THEN 'error' WHEN (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(m)) / 3600.0 > 1 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max((landed_at AT TIME ZONE 'UTC')) AS m FROM security_logs WHERE (landed_at AT TIME ZONE 'UTC') <= TIMESTAMP '2026-06-01 00:00:00') x
UNION ALL
SELECT 'admin_events' AS source_name, m AS max_loaded_at, (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(m)) / 3600.0 AS age_hours, 2 AS warn_after_hours, 12 AS error_after_hours,
  CASE WHEN m IS NULL THEN 'error' WHEN (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(m)) / 3600.0 > 12 THEN 'error' WHEN (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(m)) / 3600.0 > 2 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max((landed_at AT TIME ZONE 'UTC')) AS m FROM admin_events WHERE (landed_at AT TIME ZONE 'UTC') <= TIMESTAMP '2026-06-01 00:00:00') x
UNION ALL
SELECT 'pipeline_logs' AS source_name, m AS max_loaded_at, (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(m)) / 3600.0 AS age_hours, 1 AS warn_after_hours, 6 AS error_after_hours,
  CASE WHEN m IS NULL THEN 'error' WHEN (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(m)) / 3600.0 > 6 THEN 'error' WHEN (epoch(TIMESTAMP '2026-06-01 00:00:00') - epoch(m)) / 3600.0 > 1 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max((landed_at AT TIME ZONE 'UTC')) AS m FROM pipeline_logs WHERE (landed_at AT TIME ZONE 'UTC') <= TIMESTAMP '2026-06-01 00:00:00') x
