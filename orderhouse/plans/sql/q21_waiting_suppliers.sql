WITH
-- include plans/joined_tables
, late AS (SELECT * FROM ordered WHERE l_receiptdate > l_commitdate)
SELECT s_name, count(*) AS numwait
FROM late AS own
JOIN sellers ON s_suppkey = own.l_suppkey
SEMI JOIN lines AS other ON other.l_orderkey = own.l_orderkey AND other.l_suppkey != s_suppkey
ANTI JOIN late AS excuse ON excuse.l_orderkey = own.l_orderkey AND excuse.l_suppkey != s_suppkey
WHERE n_name = 'UPPER VELDRA' AND own.o_orderstatus = 'F'
GROUP BY ALL
ORDER BY numwait DESC, s_name NULLS FIRST
LIMIT 100
