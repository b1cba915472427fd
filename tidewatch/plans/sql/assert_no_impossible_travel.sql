SELECT user_email, count(DISTINCT region) AS location_count,
       CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS time_window_seconds
FROM (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time_p FROM security_logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, event_type ASC NULLS LAST, user_email ASC NULLS LAST, source_ip ASC NULLS LAST, region ASC NULLS LAST, event_time ASC NULLS LAST, success ASC NULLS LAST, risk_score ASC NULLS LAST, device_type ASC NULLS LAST) AS rn
  FROM parsed WHERE event_time_p IS NOT NULL AND event_id IS NOT NULL AND user_email IS NOT NULL AND source_ip IS NOT NULL
)
SELECT event_id, lower(trim(event_type, ' ')) AS event_type, user_email, source_ip, lower(trim(region, ' ')) AS region,
       event_time_p AS event_time,
       CASE lower(success) WHEN 'true' THEN true WHEN 'false' THEN false END AS success,
       risk_score, device_type, TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1) l WHERE user_email IS NOT NULL GROUP BY user_email
HAVING count(DISTINCT region) > 1 AND epoch(max(event_time)) - epoch(min(event_time)) < 3600
