WITH x AS (SELECT *, CASE WHEN regexp_full_match(trim(export_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(export_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t FROM warehouse_exports),
v AS (SELECT export_id, user_email, t AS export_time,
        list_filter([CASE WHEN risk_level IN ('high', 'critical') THEN 'high_risk' END,
                     CASE WHEN rows_exported > 100000 OR file_size_mb > 250 THEN 'large' END,
                     CASE WHEN destination IN ('external_sftp', 'email_attachment', 'api_client') THEN 'external' END,
                     CASE WHEN NOT suffix(user_email, '@corp.example') THEN 'vendor' END], lambda r: r IS NOT NULL) AS reasons
      FROM x WHERE t IS NOT NULL),
adm AS (SELECT admin_user AS k, event_time AS t FROM (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time_p FROM admin_events
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY admin_event_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, admin_user ASC NULLS LAST, action ASC NULLS LAST, target_service ASC NULLS LAST, region ASC NULLS LAST, event_time ASC NULLS LAST, change_summary ASC NULLS LAST, risk_level ASC NULLS LAST, source_ip ASC NULLS LAST) AS rn
  FROM parsed WHERE event_time_p IS NOT NULL AND admin_event_id IS NOT NULL AND admin_user IS NOT NULL AND action IS NOT NULL
)
SELECT admin_event_id, admin_user, lower(trim(action, ' ')) AS action, lower(trim(target_service, ' ')) AS target_service,
       lower(trim(region, ' ')) AS region, event_time_p AS event_time, change_summary, risk_level, source_ip,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1) a WHERE action IN ('permission_added', 'iam_policy_updated', 'bucket_policy_updated')),
lg AS (SELECT user_email AS k, event_time AS t FROM (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time_p FROM security_logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, event_type ASC NULLS LAST, user_email ASC NULLS LAST, source_ip ASC NULLS LAST, region ASC NULLS LAST, event_time ASC NULLS LAST, success ASC NULLS LAST, risk_score ASC NULLS LAST, device_type ASC NULLS LAST) AS rn
  FROM parsed WHERE event_time_p IS NOT NULL AND event_id IS NOT NULL AND user_email IS NOT NULL AND source_ip IS NOT NULL
)
SELECT event_id, lower(trim(event_type, ' ')) AS event_type, user_email, source_ip, lower(trim(region, ' ')) AS region,
       event_time_p AS event_time,
       CASE lower(success) WHEN 'true' THEN true WHEN 'false' THEN false END AS success,
       risk_score, device_type, TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1) l WHERE event_type IN ('login_failure', 'mfa_failure', 'role_assumed') AND risk_score >= 50),
tk AS (SELECT user_email AS k, CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t FROM api_token_events WHERE event_type IN ('token_used', 'token_failed_auth'))
SELECT export_id, user_email, export_time, reasons,
  (SELECT count(*) FROM adm WHERE adm.k = v.user_email AND epoch(adm.t) BETWEEN epoch(v.export_time) - 3600 AND epoch(v.export_time)) AS permission_events,
  (SELECT count(*) FROM lg WHERE lg.k = v.user_email AND epoch(lg.t) BETWEEN epoch(v.export_time) - 3600 AND epoch(v.export_time)) AS risky_logins,
  (SELECT count(*) FROM tk WHERE tk.k = v.user_email AND tk.t IS NOT NULL AND epoch(tk.t) BETWEEN epoch(v.export_time) - 3600 AND epoch(v.export_time)) AS token_events
FROM v WHERE len(reasons) > 0
