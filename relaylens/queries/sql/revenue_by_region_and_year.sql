SELECT r_name, year(o_orderdate) AS order_year, count(*) AS n_lines,
       sum(try_cast(l_extendedprice::VARCHAR AS DECIMAL(20, 2))
           * (1 - try_cast(l_discount::VARCHAR AS DECIMAL(15, 2))))::DOUBLE AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE l_returnflag <> 'R'
GROUP BY ALL
