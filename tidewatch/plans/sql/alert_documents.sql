WITH a AS (SELECT *, coalesce(nullif(concat_ws(', ', CASE WHEN is_brute_force THEN 'brute_force' END, CASE WHEN is_escalation THEN 'escalation' END, CASE WHEN is_impossible_travel THEN 'impossible_travel' END, CASE WHEN is_large_export THEN 'large_export' END, CASE WHEN is_token_rotation THEN 'token_rotation' END), ''), 'none') AS flags FROM (SELECT *, TIMESTAMP '2026-06-01 00:00:00' AS alert_generated_at FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f
WHERE is_brute_force OR is_escalation OR is_impossible_travel OR is_large_export OR is_token_rotation) x)
SELECT event_id AS doc_id, 'alerts' AS source,
       'Event ID: ' || coalesce(CAST(event_id AS VARCHAR), 'None') || chr(10) || 'Event type: ' || coalesce(CAST(event_type AS VARCHAR), 'None') || chr(10) || 'User: ' || coalesce(CAST(user_email AS VARCHAR), 'None') || chr(10) || 'Region: ' || coalesce(CAST(region AS VARCHAR), 'None') || chr(10) || 'Event time: ' || coalesce(strftime(event_time, '%Y-%m-%d %H:%M:%S'), 'None') || chr(10) || 'Flags: ' || flags AS text,
       flags
FROM a
