WITH RECURSIVE letters AS (SELECT 'abcdefghijklmnopqrstuvwxyz' AS small),
flows AS MATERIALIZED (
    SELECT DISTINCT translate(name, upper(small), small) AS source,
           regexp_extract(
               translate(command, upper(small) || chr(9) || chr(10) || chr(13), small || '   '),
               '^(?:insert +into|create +table) +([a-z0-9_.]+)', 1
           ) AS target,
           submitted_at AS time
    FROM (${script_commands}) JOIN sql_statements USING (statement_id),
         unnest(tables_read) AS read(name), letters
    WHERE status = 'ok' AND source IS NOT NULL AND target <> ''
),
-- For each number of flows, the earliest arrival. No useful chain visits a table twice.
chains AS (
    SELECT source, target, min(time) AS time, 1 AS n_flows FROM flows GROUP BY ALL
    UNION ALL
    SELECT c.source, f.target, min(f.time), n_flows + 1
    FROM chains c JOIN flows f ON f.source = c.target AND f.time > c.time
    WHERE f.target NOT IN (c.source, c.target)
    GROUP BY c.source, f.target, n_flows
)
SELECT source AS source_table, target AS target_table, min(time) AS reached_at,
       min(n_flows)::BIGINT AS n_hops
FROM chains
WHERE source <> target
GROUP BY ALL
