SELECT 'RUN_INCIDENT_' || run_id AS event_id, start_time AS event_time, 'data_reliability' AS source,
       CASE WHEN status = 'failed' THEN 'pipeline_' || error_message ELSE 'pipeline_warning' END AS event_type,
       pipeline_name AS entity,
       CASE WHEN is_schema_drift THEN 'critical' WHEN status = 'failed' THEN 'high' ELSE 'medium' END AS severity,
       CASE WHEN status = 'failed' AND error_message IS NULL THEN NULL
            ELSE 'Job ' || coalesce(pipeline_name, 'null') || ' ended with status ' || coalesce(status, 'null')
                 || ' (error ' || coalesce(error_message, 'none') || ') after '
                 || coalesce(CAST(duration_seconds AS VARCHAR), 'null') || ' seconds, '
                 || coalesce(CAST(records_processed AS VARCHAR), 'null') || ' records' END AS description,
       '{' || concat_ws(',', CASE WHEN run_id IS NOT NULL THEN '"run_id":' || to_json(run_id) END, CASE WHEN pipeline_name IS NOT NULL THEN '"pipeline_name":' || to_json(pipeline_name) END, CASE WHEN status IS NOT NULL THEN '"status":' || to_json(status) END, CASE WHEN start_time IS NOT NULL THEN '"start_time":"' || strftime(start_time, '%Y-%m-%dT%H:%M:%S') || '.000Z"' END, CASE WHEN end_time IS NOT NULL THEN '"end_time":"' || strftime(end_time, '%Y-%m-%dT%H:%M:%S') || '.000Z"' END, CASE WHEN duration_seconds IS NOT NULL THEN '"duration_seconds":' || CAST(duration_seconds AS VARCHAR) END, CASE WHEN records_processed IS NOT NULL THEN '"records_processed":' || CAST(records_processed AS VARCHAR) END, CASE WHEN error_message IS NOT NULL THEN '"error_message":' || to_json(error_message) END, CASE WHEN trigger_type IS NOT NULL THEN '"trigger_type":' || to_json(trigger_type) END, CASE WHEN is_slow IS NOT NULL THEN '"is_slow":' || CASE WHEN is_slow THEN 'true' ELSE 'false' END END, CASE WHEN is_row_count_anomaly IS NOT NULL THEN '"is_row_count_anomaly":' || CASE WHEN is_row_count_anomaly THEN 'true' ELSE 'false' END END, CASE WHEN reliability_score IS NOT NULL THEN '"reliability_score":' || CAST(reliability_score AS VARCHAR) END) || '}' AS evidence,
       TIMESTAMP '2026-06-01 00:00:00' AS created_at, run_id
FROM (WITH runs AS (WITH parsed AS (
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
FROM ranked WHERE rn = 1),
stats AS (SELECT pipeline_name, round(avg(duration_seconds), 1) AS avg_duration_seconds,
                 CAST(quantile_disc(duration_seconds, 0.9) AS INTEGER) AS p90_duration_seconds
          FROM runs GROUP BY pipeline_name),
f AS (
  SELECT r.run_id, r.pipeline_name, r.status, r.start_time, r.end_time, r.duration_seconds, r.records_processed,
         r.error_message, r.trigger_type, s.avg_duration_seconds, s.p90_duration_seconds,
         r.status = 'failed' AS is_failed, r.status = 'warning' AS is_warning,
         r.duration_seconds > s.p90_duration_seconds AS is_slow,
         r.error_message = 'row_count_anomaly_detected' AS is_row_count_anomaly,
         r.error_message IN ('null_spike_detected', 'minor_null_spike_detected') AS is_null_spike,
         r.error_message IN ('schema_mismatch_detected', 'missing_required_column') AS is_schema_drift
  FROM runs r LEFT JOIN stats s USING (pipeline_name))
SELECT *, CAST(greatest(0, 100 - CASE WHEN is_failed THEN 50 ELSE 0 END - CASE WHEN is_warning THEN 10 ELSE 0 END
         - CASE WHEN is_slow THEN 15 ELSE 0 END - CASE WHEN is_row_count_anomaly THEN 15 ELSE 0 END
         - CASE WHEN is_null_spike THEN 15 ELSE 0 END - CASE WHEN is_schema_drift THEN 25 ELSE 0 END) AS INTEGER) AS reliability_score,
       TIMESTAMP '2026-06-01 00:00:00' AS gold_load_timestamp
FROM f) s WHERE status IN ('failed', 'warning')
