SELECT statement_id, 'duration_ms' AS measure, duration_ms AS amount FROM sql_statements
UNION SELECT statement_id, 'input_bytes', input_bytes FROM sql_statements
UNION SELECT statement_id, 'result_rows', result_rows FROM sql_statements
