WITH downloads AS (
    SELECT DISTINCT conn_id, seq, octet_length(chunk) AS size FROM relay_chunks
    WHERE direction = 'down'
)
SELECT request_id, home_id, count(DISTINCT conn_id) AS n_connections,
       count(DISTINCT peer.host) AS n_hosts, min(opened_at) AS first_opened_at,
       coalesce(sum(size), 0)::BIGINT AS bytes_down
FROM session_requests JOIN relay_connections USING (request_id) LEFT JOIN downloads USING (conn_id)
WHERE use_java IS NOT TRUE AND port <> -1 AND coalesce(bind_address, '') IN ('', '0.0.0.0')
  AND outcome IS DISTINCT FROM 'refused' AND peer.host <> '::1' AND peer.host NOT LIKE '127.%'
GROUP BY ALL
