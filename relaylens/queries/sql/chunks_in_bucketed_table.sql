SELECT conn_id, count(*) AS n_rows, sum(octet_length(chunk))::BIGINT AS n_bytes, max(seq) AS max_seq
FROM relay_chunks
GROUP BY ALL
