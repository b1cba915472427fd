WITH b AS (SELECT * FROM order_feed WHERE (landed_at AT TIME ZONE 'UTC') < TIMESTAMP '2026-05-16 00:00:00'),
c AS (SELECT * FROM order_feed WHERE (landed_at AT TIME ZONE 'UTC') >= TIMESTAMP '2026-05-16 00:00:00'),
rows AS (SELECT (SELECT count(*) FROM b) AS br, (SELECT count(*) FROM c) AS cr),
cols AS (
SELECT 'order_id' AS column_name, (SELECT CASE typeof(order_id) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' END FROM order_feed LIMIT 1) AS t,
       (SELECT count(*) FILTER (WHERE order_id IS NULL) FROM b) AS bn, (SELECT count(*) FILTER (WHERE order_id IS NULL) FROM c) AS cn
UNION ALL
SELECT 'customer_id' AS column_name, (SELECT CASE typeof(customer_id) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' END FROM order_feed LIMIT 1) AS t,
       (SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM b) AS bn, (SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM c) AS cn
UNION ALL
SELECT 'service_name' AS column_name, (SELECT CASE typeof(service_name) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' END FROM order_feed LIMIT 1) AS t,
       (SELECT count(*) FILTER (WHERE service_name IS NULL) FROM b) AS bn, (SELECT count(*) FILTER (WHERE service_name IS NULL) FROM c) AS cn
UNION ALL
SELECT 'order_status' AS column_name, (SELECT CASE typeof(order_status) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' END FROM order_feed LIMIT 1) AS t,
       (SELECT count(*) FILTER (WHERE order_status IS NULL) FROM b) AS bn, (SELECT count(*) FILTER (WHERE order_status IS NULL) FROM c) AS cn
UNION ALL
SELECT 'amount' AS column_name, (SELECT CASE typeof(amount) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' END FROM order_feed LIMIT 1) AS t,
       (SELECT count(*) FILTER (WHERE amount IS NULL) FROM b) AS bn, (SELECT count(*) FILTER (WHERE amount IS NULL) FROM c) AS cn
UNION ALL
SELECT 'currency' AS column_name, (SELECT CASE typeof(currency) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' END FROM order_feed LIMIT 1) AS t,
       (SELECT count(*) FILTER (WHERE currency IS NULL) FROM b) AS bn, (SELECT count(*) FILTER (WHERE currency IS NULL) FROM c) AS cn
UNION ALL
SELECT 'region' AS column_name, (SELECT CASE typeof(region) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' END FROM order_feed LIMIT 1) AS t,
       (SELECT count(*) FILTER (WHERE region IS NULL) FROM b) AS bn, (SELECT count(*) FILTER (WHERE region IS NULL) FROM c) AS cn
UNION ALL
SELECT 'created_at' AS column_name, (SELECT CASE typeof(created_at) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' END FROM order_feed LIMIT 1) AS t,
       (SELECT count(*) FILTER (WHERE created_at IS NULL) FROM b) AS bn, (SELECT count(*) FILTER (WHERE created_at IS NULL) FROM c) AS cn
UNION ALL
SELECT 'updated_at' AS column_name, (SELECT CASE typeof(updated_at) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' END FROM order_feed LIMIT 1) AS t,
       (SELECT count(*) FILTER (WHERE updated_at IS NULL) FROM b) AS bn, (SELECT count(*) FILTER (WHERE updated_at IS NULL) FROM c) AS cn
UNION ALL
SELECT 'payment_method' AS column_name, (SELECT CASE typeof(payment_method) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' END FROM order_feed LIMIT 1) AS t,
       (SELECT count(*) FILTER (WHERE payment_method IS NULL) FROM b) AS bn, (SELECT count(*) FILTER (WHERE payment_method IS NULL) FROM c) AS cn
UNION ALL
SELECT 'is_priority_order' AS column_name, (SELECT CASE typeof(is_priority_order) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' END FROM order_feed LIMIT 1) AS t,
       (SELECT count(*) FILTER (WHERE is_priority_order IS NULL) FROM b) AS bn, (SELECT count(*) FILTER (WHERE is_priority_order IS NULL) FROM c) AS cn
UNION ALL
SELECT 'source_file' AS column_name, (SELECT CASE typeof(source_file) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' END FROM order_feed LIMIT 1) AS t,
       (SELECT count(*) FILTER (WHERE source_file IS NULL) FROM b) AS bn, (SELECT count(*) FILTER (WHERE source_file IS NULL) FROM c) AS cn
UNION ALL
SELECT 'landed_at' AS column_name, (SELECT CASE typeof(landed_at) WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp' END FROM order_feed LIMIT 1) AS t,
       (SELECT count(*) FILTER (WHERE landed_at IS NULL) FROM b) AS bn, (SELECT count(*) FILTER (WHERE landed_at IS NULL) FROM c) AS cn)
SELECT column_name, 'same' AS change, t AS baseline_type, t AS current_type,
       CASE WHEN br = 0 THEN 0.0 ELSE bn / br END AS baseline_null_rate,
       CASE WHEN cr = 0 THEN 0.0 ELSE cn / cr END AS current_null_rate,
       (CASE WHEN cr = 0 THEN 0.0 ELSE cn / cr END) - (CASE WHEN br = 0 THEN 0.0 ELSE bn / br END) AS null_rate_change,
       br AS baseline_rows, cr AS current_rows
FROM cols, rows
