WITH
-- include plans/joined_tables
SELECT c_custkey, c_name, sum(net) AS revenue, c_acctbal, n_name, c_address, c_phone, c_comment
FROM ordered JOIN buyers ON c_custkey = o_custkey
WHERE l_returnflag = 'R' AND o_orderdate BETWEEN DATE '1993-10-01' AND DATE '1993-12-31'
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, c_custkey
LIMIT 20
