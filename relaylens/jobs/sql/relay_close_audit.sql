WITH chunks AS (
    SELECT DISTINCT conn_id, direction, seq, read_at, octet_length(chunk) AS size FROM relay_chunks
),
ends AS (
    SELECT conn_id, direction AS ended_by, read_at AS ended_at FROM chunks WHERE size = 0
    QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY read_at, direction DESC) = 1
),
timed AS (
    SELECT *, (read_at > ended_at) IS TRUE AS late
    FROM relay_connections LEFT JOIN ends USING (conn_id) LEFT JOIN chunks USING (conn_id)
)
SELECT conn_id, ended_by, ended_at,
       coalesce(sum(size) FILTER (direction = 'up' AND NOT late), 0)::BIGINT AS bytes_up,
       coalesce(sum(size) FILTER (direction = 'down' AND NOT late), 0)::BIGINT AS bytes_down,
       count(*) FILTER (late AND size > 0) AS n_cut,
       coalesce(sum(size) FILTER (late), 0)::BIGINT AS bytes_cut
FROM timed
GROUP BY ALL
