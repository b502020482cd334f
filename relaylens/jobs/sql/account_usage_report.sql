WITH usage(source, app_id, moment, outcome, amount) AS (
    SELECT 'connection', app_id, opened_at, outcome, NULL FROM relay_connections
    UNION ALL
    SELECT 'statement', app_id, submitted_at, NULL, duration_ms
    FROM (SELECT DISTINCT * FROM sql_statements)
    UNION ALL
    SELECT 'chunk', app_id, read_at, NULL, octet_length(chunk)
    FROM (SELECT DISTINCT * FROM relay_chunks)
)
SELECT account_id, moment::DATE AS usage_day,
       count(*) FILTER (source = 'connection') AS n_connections,
       count(*) FILTER (outcome = 'dropped') AS n_dropped,
       count(*) FILTER (source = 'statement') AS n_statements,
       coalesce(sum(amount) FILTER (source = 'statement' AND amount > 0), 0)::BIGINT
           AS statement_ms,
       coalesce(sum(amount) FILTER (source = 'chunk'), 0)::BIGINT AS n_bytes
FROM usage LEFT JOIN spark_apps USING (app_id) LEFT JOIN compute_clusters USING (cluster_id)
GROUP BY ALL
