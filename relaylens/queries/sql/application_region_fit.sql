SELECT app_id, cloud_region, region_limit, executors <= region_limit AS fits
FROM spark_apps,
     (SELECT cloud_region, max(max_executors)::BIGINT AS region_limit FROM compute_clusters
      WHERE cloud_region IS NOT NULL GROUP BY ALL)
