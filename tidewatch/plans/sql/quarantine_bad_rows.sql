WITH o AS (SELECT *, CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(created_at, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS c FROM order_feed)
SELECT order_id, source_file, (landed_at AT TIME ZONE 'UTC') AS landed_at,
       list_filter([
         CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
         CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
         CASE WHEN c IS NULL THEN 'invalid_created_at' END,
         CASE WHEN c IS NOT NULL AND (c < TIMESTAMP '2020-01-01 00:00:00' OR c > TIMESTAMP '2026-06-01 00:00:00') THEN 'created_at_out_of_range' END,
         CASE WHEN amount IS NULL THEN 'missing_amount' END,
         CASE WHEN amount <= 0 THEN 'non_positive_amount' END,
         CASE WHEN currency IS NULL OR upper(trim(currency, ' ')) NOT IN ('USD', 'EUR', 'GBP', 'INR') THEN 'invalid_currency' END
       ], lambda x: x IS NOT NULL) AS failed_rules,
       len(list_filter([
         CASE WHEN order_id IS NULL THEN 1 END, CASE WHEN customer_id IS NULL THEN 1 END, CASE WHEN c IS NULL THEN 1 END,
         CASE WHEN c IS NOT NULL AND (c < TIMESTAMP '2020-01-01 00:00:00' OR c > TIMESTAMP '2026-06-01 00:00:00') THEN 1 END, CASE WHEN amount IS NULL THEN 1 END,
         CASE WHEN amount <= 0 THEN 1 END,
         CASE WHEN currency IS NULL OR upper(trim(currency, ' ')) NOT IN ('USD', 'EUR', 'GBP', 'INR') THEN 1 END
       ], lambda x: x IS NOT NULL)) > 0 AS quarantined
FROM o
