WITH runs AS (WITH parsed AS (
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
FROM ranked WHERE rn = 1), f AS (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time, ' '), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00')
SELECT 'CORR4_' || r.run_id || '_' || b.event_id AS correlation_id, 'brute_force_before_failure' AS correlation_type,
       r.run_id AS pipeline_run_id, r.pipeline_name, r.start_time AS pipeline_failed_at, r.error_message,
       b.event_id AS security_event_id, 'brute_force' AS security_event_type, b.event_time AS security_event_at,
       b.user_email AS involved_user, (epoch(r.start_time) - epoch(b.event_time)) / 60.0 AS time_diff_minutes,
       0.75::DOUBLE AS confidence_score,
       'Check whether the login attack on ' || coalesce(b.user_email, 'null') || ' reached the job''s credentials' AS recommendation,
       TIMESTAMP '2026-06-01 00:00:00' AS correlated_at
FROM runs r JOIN f b ON epoch(r.start_time) - epoch(b.event_time) BETWEEN 0 AND 3600
WHERE r.status = 'failed' AND b.event_type = 'brute_force'
