WITH numbered AS (
    SELECT payload_id, payload,
           unnest(range(greatest((octet_length(payload) + 65535) // 65536, 1))) AS seq
    FROM payloads WHERE payload IS NOT NULL
),
cut AS (SELECT payload_id, seq, payload[seq * 65536 + 1:(seq + 1) * 65536] AS chunk FROM numbered)
SELECT payload_id, seq, octet_length(chunk) AS n_bytes, md5(chunk) AS chunk_md5 FROM cut
