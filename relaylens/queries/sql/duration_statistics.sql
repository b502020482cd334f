WITH pairs AS (
    SELECT kind, input_bytes::DOUBLE AS x, duration_ms::DOUBLE AS y,
           y - avg(y) OVER (PARTITION BY kind) AS d
    FROM (SELECT DISTINCT * FROM sql_statements)
    WHERE input_bytes IS NOT NULL AND duration_ms IS NOT NULL
)
SELECT kind, count(*) AS n, var_samp(y) AS var_ms, stddev_samp(y) AS stddev_ms,
       covar_samp(x, y) AS covariance,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(n >= 3 AND min(y) < max(y), avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS skew,
       if(n >= 3 AND min(y) < max(y), avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS excess_kurtosis
FROM pairs
GROUP BY kind
