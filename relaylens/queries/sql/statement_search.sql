SELECT DISTINCT statement_id, submitted_at, duration_ms, sql_text
FROM sql_statements
WHERE status = 'ok' AND duration_ms >= 500 AND submitted_at >= '2025-03-01'
  AND contains(sql_text, 'd''')
