SELECT (grouping(account_id) + grouping(a.cluster_id))::BIGINT AS subtotal, account_id,
       a.cluster_id, count(*) AS n_apps, sum(executors)::BIGINT AS n_executors
FROM spark_apps a LEFT JOIN compute_clusters c ON a.cluster_id = c.cluster_id
GROUP BY ROLLUP (account_id, a.cluster_id)
