WITH o AS (SELECT event_id, event_type, user_email, source_ip, region, event_time, success,
       is_brute_force, is_escalation, is_impossible_travel, is_large_export, is_token_rotation
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST,
        event_type ASC NULLS LAST, user_email ASC NULLS LAST, source_ip ASC NULLS LAST, region ASC NULLS LAST,
        event_time ASC NULLS LAST, success ASC NULLS LAST, risk_score ASC NULLS LAST, device_type ASC NULLS LAST) AS rn
      FROM (SELECT event_id, event_type, user_email, source_ip, region, CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
                   CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success,
                   risk_score, device_type, source_file, landed_at,
                   coalesce(event_type = 'brute_force', false) AS is_brute_force,
                   coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
                   coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
                   coalesce(event_type = 'large_data_export', false) AS is_large_export,
                   coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
            FROM security_logs WHERE (landed_at AT TIME ZONE 'UTC') <= TIMESTAMP '2026-05-20 00:00:00' AND event_id IS NOT NULL) s
      WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-05-20 00:00:00') k
WHERE rn = 1), n AS (SELECT event_id, event_type, user_email, source_ip, region, event_time, success,
       is_brute_force, is_escalation, is_impossible_travel, is_large_export, is_token_rotation
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST,
        event_type ASC NULLS LAST, user_email ASC NULLS LAST, source_ip ASC NULLS LAST, region ASC NULLS LAST,
        event_time ASC NULLS LAST, success ASC NULLS LAST, risk_score ASC NULLS LAST, device_type ASC NULLS LAST) AS rn
      FROM (SELECT event_id, event_type, user_email, source_ip, region, CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
                   CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success,
                   risk_score, device_type, source_file, landed_at,
                   coalesce(event_type = 'brute_force', false) AS is_brute_force,
                   coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
                   coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
                   coalesce(event_type = 'large_data_export', false) AS is_large_export,
                   coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
            FROM security_logs WHERE (landed_at AT TIME ZONE 'UTC') <= TIMESTAMP '2026-05-27 00:00:00' AND event_id IS NOT NULL) s
      WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-05-27 00:00:00') k
WHERE rn = 1)
SELECT coalesce(o.event_id, n.event_id) AS event_id,
       CASE WHEN o.event_id IS NULL THEN 'inserted' WHEN n.event_id IS NULL THEN 'deleted' ELSE 'updated' END AS change_type
FROM o FULL OUTER JOIN n ON o.event_id = n.event_id
WHERE o.event_id IS NULL OR n.event_id IS NULL OR o.event_type IS DISTINCT FROM n.event_type OR o.user_email IS DISTINCT FROM n.user_email OR o.source_ip IS DISTINCT FROM n.source_ip OR o.region IS DISTINCT FROM n.region OR o.event_time IS DISTINCT FROM n.event_time OR o.success IS DISTINCT FROM n.success OR o.is_brute_force IS DISTINCT FROM n.is_brute_force OR o.is_escalation IS DISTINCT FROM n.is_escalation OR o.is_impossible_travel IS DISTINCT FROM n.is_impossible_travel OR o.is_large_export IS DISTINCT FROM n.is_large_export OR o.is_token_rotation IS DISTINCT FROM n.is_token_rotation
