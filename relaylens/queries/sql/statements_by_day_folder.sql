WITH statements AS (SELECT DISTINCT *, submitted_at::DATE AS submitted_day FROM sql_statements),
busiest AS (
    SELECT submitted_day FROM statements GROUP BY ALL ORDER BY count(*) DESC, submitted_day LIMIT 1
)
SELECT submitted_day, count(*) AS n_statements, count(*) FILTER (status = 'ok') AS n_ok,
       max(submitted_at) AS last_submitted_at
FROM statements
WHERE status = 'ok' OR submitted_day <> (SELECT * FROM busiest)
GROUP BY ALL
