WITH marked AS (
    SELECT *, (submitted_at <= lag(submitted_at) OVER w + INTERVAL 30 MINUTES) IS NOT TRUE AS opens
    FROM (SELECT DISTINCT statement_id, app_id, submitted_at FROM sql_statements)
    WINDOW w AS (PARTITION BY app_id ORDER BY submitted_at, statement_id)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY app_id ORDER BY submitted_at) AS spell FROM marked
)
SELECT app_id, min(submitted_at) AS spell_start,
       max(submitted_at) + INTERVAL 30 MINUTES AS spell_end, count(*) AS n_statements
FROM numbered
GROUP BY app_id, spell
