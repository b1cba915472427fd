WITH r AS (SELECT run_id, pipeline_name, start_time, CAST(records_processed AS DOUBLE) AS value FROM (WITH parsed AS (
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
FROM ranked WHERE rn = 1) x),
w AS (SELECT *, avg(value) OVER b AS baseline_mean, stddev_samp(value) OVER b AS baseline_stddev, count(value) OVER b AS n
      FROM r WINDOW b AS (PARTITION BY pipeline_name ORDER BY start_time, run_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT run_id, pipeline_name, start_time, value, baseline_mean, baseline_stddev, (value - baseline_mean) / baseline_stddev AS z_score
FROM w WHERE value IS NOT NULL AND n >= 5 AND baseline_stddev > 0 AND abs(value - baseline_mean) > 3 * baseline_stddev
