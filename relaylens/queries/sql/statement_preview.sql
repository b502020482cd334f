SELECT statement_id, row_number() OVER (ORDER BY submitted_at, statement_id) AS row_no,
       if(length(sql_text) > 20, sql_text[:17] || '...', coalesce(sql_text, 'NULL')) AS sql_cell,
       if(length(args) > 20, args[:17] || '...', coalesce(args, 'NULL')) AS args_cell
FROM (SELECT DISTINCT * FROM sql_statements)
QUALIFY row_no <= 20
