SELECT o_orderpriority, count(*) AS order_count
FROM wh_orders
SEMI JOIN wh_lineitem ON l_orderkey = o_orderkey AND l_receiptdate > l_commitdate
WHERE o_orderdate BETWEEN DATE '1993-07-01' AND DATE '1993-09-30'
GROUP BY ALL
ORDER BY o_orderpriority NULLS FIRST
