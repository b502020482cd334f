SELECT DISTINCT statement_id, request_id, submitted_at, shipped_at, status FROM sql_statements
