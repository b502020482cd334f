WITH scripts AS (
    SELECT DISTINCT statement_id,
           [regexp_replace(piece, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')
            FOR piece IN regexp_extract_all(sql_text, '(?:[^;'']|''[^'']*(?:''|$))+')
            IF regexp_matches(piece, '[^ \t\r\n]')] AS commands
    FROM sql_statements
)
SELECT statement_id, generate_subscripts(commands, 1) AS command_no, unnest(commands) AS command
FROM scripts
