SELECT question_id, question, answer, sources_used, asked_at AT TIME ZONE 'UTC' AS asked_at, response_time_ms
FROM query_history ORDER BY asked_at DESC, question_id ASC LIMIT 20
