WITH hits AS (WITH chunks AS (WITH w AS (SELECT doc_id, source, regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS words FROM (SELECT doc_id, source, text FROM (WITH c AS (SELECT * FROM (SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
       error_message, security_event_id, security_event_type, security_event_at, involved_user,
       time_diff_minutes, confidence_score, recommendation, correlated_at FROM (WITH runs AS (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(start_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(start_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS start_time_p FROM pipeline_logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, pipeline_name ASC NULLS LAST, region ASC NULLS LAST, status ASC NULLS LAST, start_time ASC NULLS LAST, end_time ASC NULLS LAST, duration_seconds ASC NULLS LAST, records_processed ASC NULLS LAST, error_message ASC NULLS LAST, trigger_type ASC NULLS LAST) AS rn
  FROM parsed WHERE start_time_p IS NOT NULL AND run_id IS NOT NULL AND pipeline_name IS NOT NULL
)
SELECT run_id, lower(trim(pipeline_name)) AS pipeline_name, lower(trim(region)) AS region,
       lower(trim(status)) AS status, start_time_p AS start_time, CASE WHEN regexp_full_match(trim(end_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(end_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS end_time,
       CAST(duration_seconds AS INTEGER) AS duration_seconds, CAST(records_processed AS BIGINT) AS records_processed,
       lower(trim(error_message)) AS error_message, lower(trim(trigger_type)) AS trigger_type,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1),
changes AS (SELECT * FROM (SELECT *, coalesce(action = 'config_change', false) AS is_config_change,
       coalesce(action = 'privilege_escalation', false) AS is_escalation,
       coalesce(action = 'user_deletion', false) AS is_user_deletion
FROM (SELECT admin_event_id, admin_user, action, target_service, region,
       CASE WHEN regexp_full_match(trim(event_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
FROM admin_events WHERE admin_event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') a WHERE action = 'config_changed' OR is_config_change)
SELECT 'CORR1_' || r.run_id || '_' || c.admin_event_id AS correlation_id,
       'security_to_pipeline' AS correlation_type, r.run_id AS pipeline_run_id, r.pipeline_name,
       r.start_time AS pipeline_failed_at, r.error_message, c.admin_event_id AS security_event_id,
       c.action AS security_event_type, c.event_time AS security_event_at, c.admin_user AS involved_user,
       (epoch(r.start_time) - epoch(c.event_time)) / 60.0 AS time_diff_minutes,
       0.90::DOUBLE AS confidence_score,
       'Review the recent change to ' || coalesce(c.target_service, 'null') || ' made by ' || coalesce(c.admin_user, 'null') || ' before rerunning the job' AS recommendation,
       TIMESTAMP '2026-06-01 00:00:00' AS correlated_at
FROM runs r JOIN changes c
  ON epoch(r.start_time) - epoch(c.event_time) BETWEEN 0 AND 1800 AND contains(r.pipeline_name, regexp_extract(c.target_service, '(\w+)-pipeline', 0))
WHERE r.status = 'failed') a
UNION ALL SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
       error_message, security_event_id, security_event_type, security_event_at, involved_user,
       time_diff_minutes, confidence_score, recommendation, correlated_at FROM (WITH f AS (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success)) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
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
WHERE e.event_type = 'privilege_escalation' AND t.event_type = 'api_token_rotation') b
UNION ALL SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
       error_message, security_event_id, security_event_type, security_event_at, involved_user,
       time_diff_minutes, confidence_score, recommendation, correlated_at FROM (WITH f AS (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success)) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00')
SELECT 'CORR3_' || x.event_id || '_' || t.event_id AS correlation_id, 'data_exfiltration' AS correlation_type,
       NULL::VARCHAR AS pipeline_run_id, NULL::VARCHAR AS pipeline_name, NULL::TIMESTAMP AS pipeline_failed_at,
       NULL::VARCHAR AS error_message, x.event_id AS security_event_id,
       'large_export_with_impossible_travel' AS security_event_type, x.event_time AS security_event_at,
       x.user_email AS involved_user, abs(epoch(x.event_time) - epoch(t.event_time)) / 60.0 AS time_diff_minutes,
       0.85::DOUBLE AS confidence_score,
       'Verify the data export made by ' || coalesce(x.user_email, 'null') || ' and the sign-in locations' AS recommendation,
       TIMESTAMP '2026-06-01 00:00:00' AS correlated_at
FROM f x JOIN f t ON abs(epoch(x.event_time) - epoch(t.event_time)) < 7200
WHERE x.event_type = 'large_data_export' AND t.event_type = 'impossible_travel') c) x WHERE confidence_score >= 0.8
           ORDER BY confidence_score DESC, correlation_id ASC LIMIT 200)
SELECT correlation_id AS doc_id, 'correlations' AS source,
       'Correlation ID: ' || coalesce(CAST(correlation_id AS VARCHAR), 'None') || chr(10) || 'Type: ' || coalesce(CAST(correlation_type AS VARCHAR), 'None') || chr(10) || 'Pipeline run ID: ' || coalesce(CAST(pipeline_run_id AS VARCHAR), 'None') || chr(10) || 'Pipeline name: ' || coalesce(CAST(pipeline_name AS VARCHAR), 'None') || chr(10) || 'Failed at: ' || coalesce(strftime(pipeline_failed_at, '%Y-%m-%d %H:%M:%S'), 'None') || chr(10) || 'Error message: ' || coalesce(CAST(error_message AS VARCHAR), 'None') || chr(10) || 'Security event ID: ' || coalesce(CAST(security_event_id AS VARCHAR), 'None') || chr(10) || 'Security event type: ' || coalesce(CAST(security_event_type AS VARCHAR), 'None') || chr(10) || 'Involved user: ' || coalesce(CAST(involved_user AS VARCHAR), 'None') || chr(10) || 'Time difference (minutes): ' || coalesce(printf('%.1f', time_diff_minutes), 'None') || chr(10) || 'Confidence: ' || coalesce(CAST(confidence_score AS VARCHAR), 'None') AS text
FROM c) c
UNION ALL SELECT doc_id, source, text FROM (WITH a AS (SELECT *, coalesce(nullif(concat_ws(', ', CASE WHEN is_brute_force THEN 'brute_force' END, CASE WHEN is_escalation THEN 'escalation' END, CASE WHEN is_impossible_travel THEN 'impossible_travel' END, CASE WHEN is_large_export THEN 'large_export' END, CASE WHEN is_token_rotation THEN 'token_rotation' END), ''), 'none') AS flags FROM (SELECT *, TIMESTAMP '2026-06-01 00:00:00' AS alert_generated_at FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success)) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f
WHERE is_brute_force OR is_escalation OR is_impossible_travel OR is_large_export OR is_token_rotation) x)
SELECT event_id AS doc_id, 'alerts' AS source,
       'Event ID: ' || coalesce(CAST(event_id AS VARCHAR), 'None') || chr(10) || 'Event type: ' || coalesce(CAST(event_type AS VARCHAR), 'None') || chr(10) || 'User: ' || coalesce(CAST(user_email AS VARCHAR), 'None') || chr(10) || 'Region: ' || coalesce(CAST(region AS VARCHAR), 'None') || chr(10) || 'Event time: ' || coalesce(strftime(event_time, '%Y-%m-%d %H:%M:%S'), 'None') || chr(10) || 'Flags: ' || flags AS text,
       flags
FROM a) a
UNION ALL SELECT doc_id, source, text FROM (WITH b AS (SELECT * FROM (SELECT date_trunc('hour', event_time) AS incident_hour, region, count(*) AS total_events,
       count(*) FILTER (WHERE is_brute_force) AS brute_force_count,
       count(*) FILTER (WHERE is_escalation) AS escalation_count,
       count(*) FILTER (WHERE is_impossible_travel) AS impossible_travel_count,
       count(*) FILTER (WHERE is_large_export) AS large_export_count,
       TIMESTAMP '2026-06-01 00:00:00' AS summary_generated_at
FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success)) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f GROUP BY 1, 2) h WHERE total_events > 5
           ORDER BY total_events DESC, incident_hour DESC, region ASC NULLS FIRST LIMIT 100)
SELECT strftime(incident_hour, '%Y-%m-%d %H:%M:%S') || '_' || coalesce(region, 'None') AS doc_id, 'incidents' AS source,
       'Hour: ' || coalesce(strftime(incident_hour, '%Y-%m-%d %H:%M:%S'), 'None') || chr(10) || 'Region: ' || coalesce(CAST(region AS VARCHAR), 'None') || chr(10) || 'Total events: ' || coalesce(CAST(total_events AS VARCHAR), 'None') || chr(10) || 'Brute force events: ' || coalesce(CAST(brute_force_count AS VARCHAR), 'None') || chr(10) || 'Privilege escalations: ' || coalesce(CAST(escalation_count AS VARCHAR), 'None') || chr(10) || 'Impossible travel events: ' || coalesce(CAST(impossible_travel_count AS VARCHAR), 'None') || chr(10) || 'Large exports: ' || coalesce(CAST(large_export_count AS VARCHAR), 'None') AS text
FROM b) i
UNION ALL SELECT doc_id, source, text FROM (SELECT path AS doc_id, 'runbooks' AS source, regexp_extract(path, '[^/]*$') AS file_name, title, body AS text FROM playbooks) r) d),
c AS (SELECT doc_id, source, words, len(words) AS n FROM w WHERE len(words) > 0),
s AS (SELECT doc_id, source, words,
             unnest(range(0, CAST(greatest(0, ceil((n - 40) / 160.0) - 1) AS BIGINT) + 1)) AS k FROM c)
SELECT doc_id, source, CAST(k AS INTEGER) AS chunk_index,
       array_to_string(words[k * 160 + 1 : k * 160 + 200], ' ') AS chunk_text,
       CAST(len(words[k * 160 + 1 : k * 160 + 200]) AS INTEGER) AS n_words
FROM s),
d AS (SELECT doc_id, chunk_index, min(chunk_text) AS chunk_text FROM chunks GROUP BY doc_id, chunk_index),
sized AS (SELECT doc_id, chunk_index, regexp_extract_all(lower(chunk_text), '[\p{L}\p{N}]+') AS toks FROM d),
sz AS (SELECT *, len(toks) AS dl FROM sized),
stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM sz),
post AS (SELECT doc_id, chunk_index, dl, term, count(*) AS f
         FROM (SELECT doc_id, chunk_index, dl, unnest(toks) AS term FROM sz) u GROUP BY doc_id, chunk_index, dl, term),
dfreq AS (SELECT term, count(*) AS nt FROM post GROUP BY term),
q AS (SELECT DISTINCT question_id, unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}]+')) AS term FROM query_history),
sc AS (SELECT q.question_id, p.doc_id, p.chunk_index,
              sum(ln(1 + (stats.n - dfreq.nt + 0.5) / (dfreq.nt + 0.5)) * p.f * 2.2
                  / (p.f + 1.2 * (0.25 + 0.75 * p.dl / stats.avgdl))) AS score
       FROM q JOIN dfreq ON q.term = dfreq.term JOIN post p ON p.term = q.term CROSS JOIN stats
       GROUP BY q.question_id, p.doc_id, p.chunk_index),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, doc_id, chunk_index) AS rk
      FROM sc WHERE score > 0)
SELECT question_id, CAST(rk AS INTEGER) AS rank, doc_id, CAST(chunk_index AS INTEGER) AS chunk_index, score
FROM r WHERE rk <= 5),
texts AS (SELECT doc_id, chunk_index, min(chunk_text) AS chunk_text FROM (WITH w AS (SELECT doc_id, source, regexp_extract_all(text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS words FROM (SELECT doc_id, source, text FROM (WITH c AS (SELECT * FROM (SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
       error_message, security_event_id, security_event_type, security_event_at, involved_user,
       time_diff_minutes, confidence_score, recommendation, correlated_at FROM (WITH runs AS (WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(start_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(start_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS start_time_p FROM pipeline_logs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY landed_at DESC NULLS LAST, source_file DESC NULLS LAST, pipeline_name ASC NULLS LAST, region ASC NULLS LAST, status ASC NULLS LAST, start_time ASC NULLS LAST, end_time ASC NULLS LAST, duration_seconds ASC NULLS LAST, records_processed ASC NULLS LAST, error_message ASC NULLS LAST, trigger_type ASC NULLS LAST) AS rn
  FROM parsed WHERE start_time_p IS NOT NULL AND run_id IS NOT NULL AND pipeline_name IS NOT NULL
)
SELECT run_id, lower(trim(pipeline_name)) AS pipeline_name, lower(trim(region)) AS region,
       lower(trim(status)) AS status, start_time_p AS start_time, CASE WHEN regexp_full_match(trim(end_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(end_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS end_time,
       CAST(duration_seconds AS INTEGER) AS duration_seconds, CAST(records_processed AS BIGINT) AS records_processed,
       lower(trim(error_message)) AS error_message, lower(trim(trigger_type)) AS trigger_type,
       TIMESTAMP '2026-06-01 00:00:00' AS silver_load_timestamp, DATE '2026-06-01' AS silver_load_date
FROM ranked WHERE rn = 1),
changes AS (SELECT * FROM (SELECT *, coalesce(action = 'config_change', false) AS is_config_change,
       coalesce(action = 'privilege_escalation', false) AS is_escalation,
       coalesce(action = 'user_deletion', false) AS is_user_deletion
FROM (SELECT admin_event_id, admin_user, action, target_service, region,
       CASE WHEN regexp_full_match(trim(event_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
FROM admin_events WHERE admin_event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') a WHERE action = 'config_changed' OR is_config_change)
SELECT 'CORR1_' || r.run_id || '_' || c.admin_event_id AS correlation_id,
       'security_to_pipeline' AS correlation_type, r.run_id AS pipeline_run_id, r.pipeline_name,
       r.start_time AS pipeline_failed_at, r.error_message, c.admin_event_id AS security_event_id,
       c.action AS security_event_type, c.event_time AS security_event_at, c.admin_user AS involved_user,
       (epoch(r.start_time) - epoch(c.event_time)) / 60.0 AS time_diff_minutes,
       0.90::DOUBLE AS confidence_score,
       'Review the recent change to ' || coalesce(c.target_service, 'null') || ' made by ' || coalesce(c.admin_user, 'null') || ' before rerunning the job' AS recommendation,
       TIMESTAMP '2026-06-01 00:00:00' AS correlated_at
FROM runs r JOIN changes c
  ON epoch(r.start_time) - epoch(c.event_time) BETWEEN 0 AND 1800 AND contains(r.pipeline_name, regexp_extract(c.target_service, '(\w+)-pipeline', 0))
WHERE r.status = 'failed') a
UNION ALL SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
       error_message, security_event_id, security_event_type, security_event_at, involved_user,
       time_diff_minutes, confidence_score, recommendation, correlated_at FROM (WITH f AS (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success)) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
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
WHERE e.event_type = 'privilege_escalation' AND t.event_type = 'api_token_rotation') b
UNION ALL SELECT correlation_id, correlation_type, pipeline_run_id, pipeline_name, pipeline_failed_at,
       error_message, security_event_id, security_event_type, security_event_at, involved_user,
       time_diff_minutes, confidence_score, recommendation, correlated_at FROM (WITH f AS (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success)) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00')
SELECT 'CORR3_' || x.event_id || '_' || t.event_id AS correlation_id, 'data_exfiltration' AS correlation_type,
       NULL::VARCHAR AS pipeline_run_id, NULL::VARCHAR AS pipeline_name, NULL::TIMESTAMP AS pipeline_failed_at,
       NULL::VARCHAR AS error_message, x.event_id AS security_event_id,
       'large_export_with_impossible_travel' AS security_event_type, x.event_time AS security_event_at,
       x.user_email AS involved_user, abs(epoch(x.event_time) - epoch(t.event_time)) / 60.0 AS time_diff_minutes,
       0.85::DOUBLE AS confidence_score,
       'Verify the data export made by ' || coalesce(x.user_email, 'null') || ' and the sign-in locations' AS recommendation,
       TIMESTAMP '2026-06-01 00:00:00' AS correlated_at
FROM f x JOIN f t ON abs(epoch(x.event_time) - epoch(t.event_time)) < 7200
WHERE x.event_type = 'large_data_export' AND t.event_type = 'impossible_travel') c) x WHERE confidence_score >= 0.8
           ORDER BY confidence_score DESC, correlation_id ASC LIMIT 200)
SELECT correlation_id AS doc_id, 'correlations' AS source,
       'Correlation ID: ' || coalesce(CAST(correlation_id AS VARCHAR), 'None') || chr(10) || 'Type: ' || coalesce(CAST(correlation_type AS VARCHAR), 'None') || chr(10) || 'Pipeline run ID: ' || coalesce(CAST(pipeline_run_id AS VARCHAR), 'None') || chr(10) || 'Pipeline name: ' || coalesce(CAST(pipeline_name AS VARCHAR), 'None') || chr(10) || 'Failed at: ' || coalesce(strftime(pipeline_failed_at, '%Y-%m-%d %H:%M:%S'), 'None') || chr(10) || 'Error message: ' || coalesce(CAST(error_message AS VARCHAR), 'None') || chr(10) || 'Security event ID: ' || coalesce(CAST(security_event_id AS VARCHAR), 'None') || chr(10) || 'Security event type: ' || coalesce(CAST(security_event_type AS VARCHAR), 'None') || chr(10) || 'Involved user: ' || coalesce(CAST(involved_user AS VARCHAR), 'None') || chr(10) || 'Time difference (minutes): ' || coalesce(printf('%.1f', time_diff_minutes), 'None') || chr(10) || 'Confidence: ' || coalesce(CAST(confidence_score AS VARCHAR), 'None') AS text
FROM c) c
UNION ALL SELECT doc_id, source, text FROM (WITH a AS (SELECT *, coalesce(nullif(concat_ws(', ', CASE WHEN is_brute_force THEN 'brute_force' END, CASE WHEN is_escalation THEN 'escalation' END, CASE WHEN is_impossible_travel THEN 'impossible_travel' END, CASE WHEN is_large_export THEN 'large_export' END, CASE WHEN is_token_rotation THEN 'token_rotation' END), ''), 'none') AS flags FROM (SELECT *, TIMESTAMP '2026-06-01 00:00:00' AS alert_generated_at FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success)) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f
WHERE is_brute_force OR is_escalation OR is_impossible_travel OR is_large_export OR is_token_rotation) x)
SELECT event_id AS doc_id, 'alerts' AS source,
       'Event ID: ' || coalesce(CAST(event_id AS VARCHAR), 'None') || chr(10) || 'Event type: ' || coalesce(CAST(event_type AS VARCHAR), 'None') || chr(10) || 'User: ' || coalesce(CAST(user_email AS VARCHAR), 'None') || chr(10) || 'Region: ' || coalesce(CAST(region AS VARCHAR), 'None') || chr(10) || 'Event time: ' || coalesce(strftime(event_time, '%Y-%m-%d %H:%M:%S'), 'None') || chr(10) || 'Flags: ' || flags AS text,
       flags
FROM a) a
UNION ALL SELECT doc_id, source, text FROM (WITH b AS (SELECT * FROM (SELECT date_trunc('hour', event_time) AS incident_hour, region, count(*) AS total_events,
       count(*) FILTER (WHERE is_brute_force) AS brute_force_count,
       count(*) FILTER (WHERE is_escalation) AS escalation_count,
       count(*) FILTER (WHERE is_impossible_travel) AS impossible_travel_count,
       count(*) FILTER (WHERE is_large_export) AS large_export_count,
       TIMESTAMP '2026-06-01 00:00:00' AS summary_generated_at
FROM (SELECT *, coalesce(event_type = 'brute_force', false) AS is_brute_force,
       coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
       coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel,
       coalesce(event_type = 'large_data_export', false) AS is_large_export,
       coalesce(event_type = 'api_token_rotation', false) AS is_token_rotation
FROM (SELECT event_id, event_type, user_email, source_ip, region,
       CASE WHEN regexp_full_match(trim(event_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE lower(trim(success)) WHEN 'true' THEN true WHEN 'false' THEN false END AS success
FROM security_logs WHERE event_id IS NOT NULL) s
WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2020-01-01 00:00:00' AND event_time <= TIMESTAMP '2026-06-01 00:00:00') f GROUP BY 1, 2) h WHERE total_events > 5
           ORDER BY total_events DESC, incident_hour DESC, region ASC NULLS FIRST LIMIT 100)
SELECT strftime(incident_hour, '%Y-%m-%d %H:%M:%S') || '_' || coalesce(region, 'None') AS doc_id, 'incidents' AS source,
       'Hour: ' || coalesce(strftime(incident_hour, '%Y-%m-%d %H:%M:%S'), 'None') || chr(10) || 'Region: ' || coalesce(CAST(region AS VARCHAR), 'None') || chr(10) || 'Total events: ' || coalesce(CAST(total_events AS VARCHAR), 'None') || chr(10) || 'Brute force events: ' || coalesce(CAST(brute_force_count AS VARCHAR), 'None') || chr(10) || 'Privilege escalations: ' || coalesce(CAST(escalation_count AS VARCHAR), 'None') || chr(10) || 'Impossible travel events: ' || coalesce(CAST(impossible_travel_count AS VARCHAR), 'None') || chr(10) || 'Large exports: ' || coalesce(CAST(large_export_count AS VARCHAR), 'None') AS text
FROM b) i
UNION ALL SELECT doc_id, source, text FROM (SELECT path AS doc_id, 'runbooks' AS source, regexp_extract(path, '[^/]*$') AS file_name, title, body AS text FROM playbooks) r) d),
c AS (SELECT doc_id, source, words, len(words) AS n FROM w WHERE len(words) > 0),
s AS (SELECT doc_id, source, words,
             unnest(range(0, CAST(greatest(0, ceil((n - 40) / 160.0) - 1) AS BIGINT) + 1)) AS k FROM c)
SELECT doc_id, source, CAST(k AS INTEGER) AS chunk_index,
       array_to_string(words[k * 160 + 1 : k * 160 + 200], ' ') AS chunk_text,
       CAST(len(words[k * 160 + 1 : k * 160 + 200]) AS INTEGER) AS n_words
FROM s) c GROUP BY doc_id, chunk_index),
j AS (SELECT h.question_id, h.rank, t.chunk_text, h.doc_id FROM hits h
      JOIN texts t ON t.doc_id = h.doc_id AND t.chunk_index = h.chunk_index
      WHERE t.chunk_text IS NOT NULL AND t.chunk_text <> ''),
g AS (SELECT question_id, string_agg(chunk_text, chr(10) || chr(10) || '---' || chr(10) || chr(10) ORDER BY rank) AS context,
             list_sort(list_distinct(list(doc_id))) AS sources FROM j GROUP BY question_id)
SELECT qh.question_id, qh.question, coalesce(g.context, '') AS context,
       coalesce(g.sources, CAST([] AS VARCHAR[])) AS sources, coalesce(g.context, '') <> '' AS has_evidence,
       'Answer the question using only the evidence below.' || chr(10) || chr(10) || 'Evidence:' || chr(10)
       || coalesce(g.context, '') || chr(10) || chr(10) || 'Question: ' || coalesce(qh.question, 'null') AS prompt
FROM query_history qh LEFT JOIN g ON g.question_id = qh.question_id
