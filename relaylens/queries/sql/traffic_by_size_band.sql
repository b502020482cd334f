SELECT CASE WHEN size = 0 THEN 'end' WHEN size < 128 THEN 'small' WHEN size < 4096 THEN 'medium'
            WHEN size < 65536 THEN 'large' WHEN size = 65536 THEN 'full'
            ELSE 'oversize' END AS band,
       direction, count(*) AS n_chunks, sum(size)::BIGINT AS n_bytes
FROM (SELECT DISTINCT *, octet_length(chunk) AS size FROM relay_chunks)
GROUP BY ALL
