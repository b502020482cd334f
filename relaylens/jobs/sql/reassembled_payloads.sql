WITH chunks AS (
    SELECT *, min(seq) FILTER (octet_length(chunk) = 0)
                  OVER (PARTITION BY conn_id, direction) AS end_seq
    FROM (SELECT DISTINCT conn_id, direction, seq, chunk FROM relay_chunks)
),
streams AS (
    SELECT conn_id, direction, end_seq,
           count(*) FILTER (end_seq IS NULL OR seq < end_seq) AS n_chunks,
           count(*) FILTER (seq BETWEEN 0 AND end_seq) AS n_present,
           unhex(coalesce(string_agg(hex(chunk), '' ORDER BY seq)
                              FILTER (end_seq IS NULL OR seq < end_seq), '')) AS payload
    FROM chunks GROUP BY ALL
)
SELECT conn_id, direction, n_chunks, octet_length(payload) AS n_bytes, md5(payload) AS payload_md5,
       end_seq IS NOT NULL AS ended, (n_present > end_seq) IS TRUE AS complete
FROM streams
