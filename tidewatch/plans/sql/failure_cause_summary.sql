WITH runs AS (SELECT * FROM (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(start_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(start_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS start_time_p FROM pipeline_logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, pipeline_name ASC NULLS LAST, region ASC NULLS LAST, status ASC NULLS LAST, start_time ASC NULLS LAST, end_time ASC NULLS LAST, duration_seconds ASC NULLS LAST, records_processed ASC NULLS LAST, error_message ASC NULLS LAST, trigger_type ASC NULLS LAST) AS rn
  FROM parsed WHERE start_time_p IS NOT NULL AND run_id IS NOT NULL AND pipeline_name IS NOT NULL
)
SELECT run_id, lower(trim(pipeline_name, ' ')) AS pipeline_name, lower(trim(region, ' ')) AS region,
       lower(trim(status, ' ')) AS status, start_time_p AS start_time, CASE WHEN regexp_full_match(trim(end_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(end_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS end_time,
       CAST(duration_seconds AS INTEGER) AS duration_seconds, CAST(records_processed AS BIGINT) AS records_processed,
       lower(trim(error_message, ' ')) AS error_message, lower(trim(trigger_type, ' ')) AS trigger_type,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1) r WHERE status = 'failed'),
ev AS (
  SELECT 'admin' AS source, admin_event_id AS event_id, event_time, action AS event_type, admin_user AS actor, target_service AS job FROM (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time_p FROM admin_events
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY admin_event_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, admin_user ASC NULLS LAST, action ASC NULLS LAST, target_service ASC NULLS LAST, region ASC NULLS LAST, event_time ASC NULLS LAST, change_summary ASC NULLS LAST, risk_level ASC NULLS LAST, source_ip ASC NULLS LAST) AS rn
  FROM parsed WHERE event_time_p IS NOT NULL AND admin_event_id IS NOT NULL AND admin_user IS NOT NULL AND action IS NOT NULL
)
SELECT admin_event_id, admin_user, lower(trim(action, ' ')) AS action, lower(trim(target_service, ' ')) AS target_service,
       lower(trim(region, ' ')) AS region, event_time_p AS event_time, change_summary, risk_level, source_ip,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1) a
  UNION ALL
  SELECT 'token', token_event_id, CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END, event_type, user_email, service_name FROM api_token_events
  UNION ALL
  SELECT 'security', event_id, event_time, event_type, user_email, NULL FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f
  WHERE is_brute_force OR is_escalation OR is_impossible_travel OR is_large_export OR is_token_rotation),
p AS (SELECT r.run_id, e.source, e.event_id, e.event_time, e.event_type, e.actor,
             CAST(epoch(r.start_time) - epoch(e.event_time) AS BIGINT) AS seconds_before
      FROM runs r JOIN ev e ON epoch(r.start_time) - epoch(e.event_time) BETWEEN 0 AND 1800
        AND (e.source = 'security' OR e.job = r.pipeline_name)),
c AS (SELECT run_id, count(*) FILTER (WHERE source = 'admin') AS a, count(*) FILTER (WHERE source = 'token') AS t,
             count(*) FILTER (WHERE source = 'security') AS s FROM p GROUP BY run_id),
j AS (SELECT r.run_id, r.pipeline_name, r.start_time, r.error_message,
        CASE WHEN r.error_message IN ('s3_access_denied') THEN 'access'
             WHEN r.error_message IN ('schema_mismatch_detected', 'missing_required_column', 'invalid_timestamp_format') THEN 'schema'
             WHEN r.error_message IN ('api_token_expired') THEN 'token'
             WHEN r.error_message IN ('negative_amount_threshold_exceeded', 'null_spike_detected', 'row_count_anomaly_detected') THEN 'data_quality'
             WHEN r.error_message IN ('database_connection_timeout', 'job_cluster_startup_failed') THEN 'infrastructure'
             ELSE 'unknown' END AS cause,
        coalesce(c.a, 0) AS admin_evidence, coalesce(c.t, 0) AS token_evidence, coalesce(c.s, 0) AS security_evidence
      FROM runs r LEFT JOIN c USING (run_id))
, t AS (SELECT *, CASE WHEN admin_evidence + token_evidence + security_evidence > 0 OR cause IN ('access', 'token')
                 OR pipeline_name IN ('orders-pipeline', 'payments-pipeline') THEN 'critical' ELSE 'medium' END AS severity
FROM j)
SELECT pipeline_name, cause, severity, count(*) AS failed_runs,
       count(*) FILTER (WHERE admin_evidence + token_evidence + security_evidence > 0) AS runs_with_evidence
FROM t GROUP BY pipeline_name, cause, severity
ORDER BY failed_runs DESC, pipeline_name ASC, cause ASC, severity ASC
