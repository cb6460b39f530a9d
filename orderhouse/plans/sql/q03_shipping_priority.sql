WITH
-- include plans/joined_tables
SELECT l_orderkey, sum(net) AS revenue, o_orderdate, o_shippriority
FROM ordered JOIN wh_customer ON c_custkey = o_custkey
WHERE c_mktsegment = 'BUILDING'
  AND o_orderdate < DATE '1995-03-15' AND l_shipdate > DATE '1995-03-15'
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, o_orderdate, l_orderkey
LIMIT 10
