WITH f AS (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00')
SELECT 'CORR2_' || e.event_id || '_' || t.event_id AS correlation_id, 'lateral_movement' AS correlation_type,
       NULL::VARCHAR AS pipeline_run_id, NULL::VARCHAR AS pipeline_name, NULL::TIMESTAMP AS pipeline_failed_at,
       NULL::VARCHAR AS error_message, e.event_id AS security_event_id,
       'privilege_escalation_then_token_rotation' AS security_event_type, e.event_time AS security_event_at,
       e.user_email AS involved_user, (epoch(t.event_time) - epoch(e.event_time)) / 60.0 AS time_diff_minutes,
       0.88::DOUBLE AS confidence_score,
       'Check the new rights and rotated tokens of ' || coalesce(e.user_email, 'null') AS recommendation,
       TIMESTAMP '2026-06-01 00:00:00' AS correlated_at
FROM f e JOIN f t ON e.user_email = t.user_email
  AND epoch(t.event_time) - epoch(e.event_time) BETWEEN 0 AND 600
WHERE e.event_type = 'privilege_escalation' AND t.event_type = 'api_token_rotation'
