SELECT payload_id, count(*) AS n_bytes, count(DISTINCT byte) AS n_symbols,
       entropy(byte) AS entropy_bits
FROM (SELECT payload_id, unnest(regexp_extract_all(hex(payload), '..')) AS byte FROM payloads)
GROUP BY ALL
