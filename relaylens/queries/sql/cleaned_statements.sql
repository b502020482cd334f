WITH marked AS (
    SELECT * REPLACE (nullif(result_rows, -1) AS result_rows, nullif(kind, '') AS kind,
                      if(isnan(cpu_seconds), NULL, cpu_seconds) AS cpu_seconds)
    FROM sql_statements
)
SELECT statement_id, coalesce(kind, 'unknown') AS kind, coalesce(status, 'unknown') AS status,
       coalesce(duration_ms, 0) AS duration_ms, coalesce(input_bytes, 0) AS input_bytes,
       coalesce(result_rows, 0) AS result_rows, coalesce(cpu_seconds, 0) AS cpu_seconds
FROM marked
WHERE list_count([duration_ms, input_bytes, result_rows, cpu_seconds]) >= 3
