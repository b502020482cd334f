SELECT payload_id, md5(payload) AS md5_hex, sha256(payload) AS sha256_hex,
       base64(payload) AS base64_text, length(try(decode(payload))) AS n_chars
FROM payloads
