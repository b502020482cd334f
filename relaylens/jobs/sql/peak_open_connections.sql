WITH lasting AS (SELECT * FROM relay_connections WHERE closed_at IS NULL OR closed_at > opened_at),
levels AS (
    SELECT a.app_id, a.conn_id, a.opened_at, count(*) AS n_open
    FROM lasting a
    JOIN lasting b ON a.app_id = b.app_id AND b.opened_at <= a.opened_at
                  AND a.opened_at < coalesce(b.closed_at, 'infinity')
    GROUP BY ALL
)
SELECT app_id, count(*) AS n_connections, max(n_open) AS peak_open,
       first(opened_at ORDER BY n_open DESC, opened_at) AS peak_at
FROM levels
GROUP BY ALL
