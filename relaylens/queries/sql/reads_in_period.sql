SELECT conn_id, seq, read_at FROM relay_chunks
WHERE read_at >= '2025-03-03' AND read_at < '2025-03-10'
