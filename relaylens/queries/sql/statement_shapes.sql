WITH shaped AS (
    SELECT DISTINCT statement_id, app_id, status, duration_ms,
           sql_text
               .regexp_replace('''[^'']*''', '?', 'g')
               .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               .regexp_replace('[0-9]+', '?', 'g')
               .regexp_replace('[ \t\r\n]+', ' ', 'g')
               .regexp_replace('^ | $', '', 'g')
               .regexp_replace('\?([ ,.]*\?)+', '?', 'g') AS shape
    FROM sql_statements
    WHERE sql_text IS NOT NULL
),
placed AS (
    SELECT *, count(duration_ms) OVER (PARTITION BY shape ORDER BY duration_ms) AS at_or_below,
           count(duration_ms) OVER (PARTITION BY shape) AS n_timed
    FROM shaped
)
SELECT shape, count(*) AS n_statements, count(DISTINCT app_id) AS n_apps,
       count(*) FILTER (status = 'failed') AS n_failed, sum(duration_ms)::BIGINT AS total_ms,
       min(duration_ms) FILTER (100 * at_or_below >= 95 * n_timed) AS p95_ms
FROM placed
GROUP BY ALL
