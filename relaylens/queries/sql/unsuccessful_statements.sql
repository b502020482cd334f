SELECT statement_id, kind, status, duration_ms
FROM sql_statements
WHERE coalesce(status, 'failed') IN ('failed', 'cancelled')
  AND duration_ms BETWEEN 100 AND 60000
  AND kind <> 'describe'
  AND regexp_matches(sql_text, '^insert|core\.[a-z]+_log')
