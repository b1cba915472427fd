WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time_p FROM admin_events
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY admin_event_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, admin_user ASC NULLS LAST, action ASC NULLS LAST, target_service ASC NULLS LAST, region ASC NULLS LAST, event_time ASC NULLS LAST, change_summary ASC NULLS LAST, risk_level ASC NULLS LAST, source_ip ASC NULLS LAST) AS rn
  FROM parsed WHERE event_time_p IS NOT NULL AND admin_event_id IS NOT NULL AND admin_user IS NOT NULL AND action IS NOT NULL
)
SELECT admin_event_id, admin_user, lower(trim(action, ' ')) AS action, lower(trim(target_service, ' ')) AS target_service,
       lower(trim(region, ' ')) AS region, event_time_p AS event_time, change_summary, risk_level, source_ip,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1
