SELECT conn_id, direction, seq, app_id, read_at, shipped_at, md5(chunk) AS chunk_md5
FROM relay_chunks
