SELECT 'CC_' || admin_user || '_' || target_service AS alert_id, 'suspicious_config_change' AS alert_type,
       admin_user AS user_email, region, 'high' AS severity, 0.80::DOUBLE AS confidence_score,
       'Configuration of ' || coalesce(target_service, 'null') || ' changed by ' || coalesce(admin_user, 'null') AS description,
       count(*) AS event_count, min(event_time) AS first_seen, max(event_time) AS last_seen,
       TIMESTAMP '2026-06-01 00:00:00' AS detected_at, target_service
FROM (SELECT *, coalesce(action = 'config_change', false) AS is_config_change,
       coalesce(action = 'privilege_escalation', false) AS is_escalation,
       coalesce(action = 'user_deletion', false) AS is_user_deletion
FROM (SELECT admin_event_id, admin_user, action, target_service, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
FROM admin_events WHERE admin_event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') a WHERE action = 'config_changed' OR is_config_change
GROUP BY admin_user, target_service, region
