SELECT conn_id, direction, seq, app_id, read_at, octet_length(chunk) AS n_bytes FROM relay_chunks
