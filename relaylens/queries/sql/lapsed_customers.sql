WITH balances AS (
    SELECT c_custkey, c_nationkey, try_cast(c_acctbal::VARCHAR AS DECIMAL(18, 2)) AS balance
    FROM customer WHERE c_nationkey IS NOT NULL
    QUALIFY balance * count(*) FILTER (balance > 0) OVER (PARTITION BY c_nationkey)
            > sum(balance) FILTER (balance > 0) OVER (PARTITION BY c_nationkey)
)
SELECT c_custkey, max(o_orderdate)::DATE AS last_order_day,
       (SELECT max(o_orderdate)::DATE FROM orders) - last_order_day AS days_silent,
       count(*) AS n_orders,
       count(*) FILTER (o_orderkey IN (SELECT l_orderkey FROM lineitem WHERE l_returnflag = 'R'))
           AS n_returned
FROM balances JOIN orders ON o_custkey = c_custkey
WHERE o_orderdate IS NOT NULL
GROUP BY c_custkey
HAVING (SELECT max(o_orderdate)::DATE FROM orders) - last_order_day > 365
