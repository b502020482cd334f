SELECT request_id, statement_id, submitted_at, status, duration_ms
FROM sql_statements
QUALIFY row_number()
    OVER (PARTITION BY request_id ORDER BY submitted_at DESC, statement_id DESC) = 1
