SELECT conn_id, direction, seq,
       if(size = 0, 0, size + CASE WHEN size <= 125 THEN 2 WHEN size <= 65535 THEN 4 ELSE 10 END
                            + if(direction = 'up', 4, 0)) AS wire_bytes
FROM (SELECT *, octet_length(chunk) AS size FROM relay_chunks)
