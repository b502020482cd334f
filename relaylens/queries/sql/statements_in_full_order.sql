SELECT statement_id,
       row_number()
           OVER (ORDER BY status NULLS LAST, duration_ms DESC NULLS FIRST, statement_id) AS row_no,
       status, duration_ms
FROM (SELECT DISTINCT * FROM sql_statements)
