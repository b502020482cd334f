SELECT statement_id, row_number() OVER (ORDER BY submitted_at DESC, statement_id DESC) AS row_no,
       app_id, submitted_at
FROM (SELECT DISTINCT * FROM sql_statements)
QUALIFY row_no BETWEEN 101 AND 150
