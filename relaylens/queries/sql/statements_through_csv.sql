SELECT statement_id, submitted_at, kind, sql_text, duration_ms, cpu_seconds FROM sql_statements
