SELECT conn_id, row_number() OVER (ORDER BY n_bytes DESC, conn_id) AS place, n_bytes, n_chunks
FROM (SELECT conn_id, sum(octet_length(chunk))::BIGINT AS n_bytes, count(*) AS n_chunks
      FROM (SELECT DISTINCT * FROM relay_chunks) GROUP BY ALL)
QUALIFY place <= 10
