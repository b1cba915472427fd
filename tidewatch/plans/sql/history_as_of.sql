SELECT * FROM (WITH cutoffs AS (
  SELECT TIMESTAMP '2026-05-02 00:00:00' + INTERVAL (d) DAY AS c FROM range(0, 38) t(d)
),
staged AS (
  SELECT event_id, event_type, user_email, source_ip, region, CASE WHEN regexp_full_match(trim(event_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(event_time), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
         CASE lower(trim(success, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS success,
         risk_score, device_type, source_file, (landed_at AT TIME ZONE 'UTC') AS landed
  FROM security_logs WHERE event_id IS NOT NULL
),
seen AS (
  SELECT c.c, s.*, row_number() OVER (PARTITION BY c.c, s.event_id ORDER BY s.landed DESC NULLS LAST,
           s.source_file DESC NULLS LAST, s.event_type ASC NULLS LAST, s.user_email ASC NULLS LAST,
           s.source_ip ASC NULLS LAST, s.region ASC NULLS LAST, s.event_time ASC NULLS LAST,
           s.success ASC NULLS LAST, s.risk_score ASC NULLS LAST, s.device_type ASC NULLS LAST) AS rn
  FROM cutoffs c JOIN staged s ON s.landed <= c.c AND s.event_time IS NOT NULL
       AND s.event_time >= TIMESTAMP '2020-01-01 00:00:00' AND s.event_time <= c.c
),
state AS (
  SELECT c, event_id, event_type, user_email, event_time,
         coalesce(event_type = 'brute_force', false) AS is_brute_force,
         coalesce(event_type = 'privilege_escalation', false) AS is_escalation,
         coalesce(event_type = 'impossible_travel', false) AS is_impossible_travel
  FROM seen WHERE rn = 1
),
marked AS (
  SELECT *, lag(is_brute_force) OVER w AS p1, lag(is_escalation) OVER w AS p2,
         lag(is_impossible_travel) OVER w AS p3, row_number() OVER w AS k
  FROM state WINDOW w AS (PARTITION BY event_id ORDER BY c)
),
opened AS (
  SELECT * FROM marked
  WHERE k = 1 OR p1 IS DISTINCT FROM is_brute_force OR p2 IS DISTINCT FROM is_escalation
        OR p3 IS DISTINCT FROM is_impossible_travel
)
SELECT event_id, event_type, user_email, is_brute_force, is_escalation, is_impossible_travel,
       event_time, c AS valid_from, lead(c) OVER (PARTITION BY event_id ORDER BY c) AS valid_to
FROM opened) h
WHERE valid_from <= TIMESTAMP '2026-05-20 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2026-05-20 00:00:00')
