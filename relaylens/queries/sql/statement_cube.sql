SELECT grouping(kind, status) AS subtotal, kind, status, count(*) AS n_statements,
       sum(duration_ms)::BIGINT AS total_ms
FROM (SELECT DISTINCT * FROM sql_statements)
GROUP BY CUBE (kind, status)
