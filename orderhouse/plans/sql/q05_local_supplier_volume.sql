WITH
-- include plans/joined_tables
SELECT n_name, sum(net) AS revenue
FROM ordered
JOIN sellers ON s_suppkey = l_suppkey
JOIN wh_customer ON c_custkey = o_custkey AND c_nationkey = s_nationkey
WHERE year(o_orderdate) = 1994 AND r_name = 'CORVASSE'
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, n_name
