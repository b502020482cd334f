SELECT app_id, count(*) AS n_chunks, quantile_cont(size, 0.25) AS p25,
       quantile_cont(size, 0.5) AS p50, quantile_cont(size, 0.75) AS p75,
       quantile_cont(size, 0.99) AS p99
FROM (SELECT DISTINCT *, octet_length(chunk) AS size FROM relay_chunks)
WHERE size > 0
GROUP BY ALL
