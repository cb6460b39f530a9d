WITH
-- include plans/joined_tables
, days AS (SELECT DATE '1995-03-01' + n::INT AS cutoff FROM range(31) AS offsets (n)),
unshipped AS (
    SELECT c_mktsegment, cutoff, l_orderkey, sum(net) AS revenue, o_orderdate
    FROM ordered
    JOIN wh_customer ON c_custkey = o_custkey
    JOIN days ON o_orderdate < cutoff AND cutoff < l_shipdate
    WHERE c_mktsegment IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY')
    GROUP BY ALL
)
SELECT c_mktsegment, cutoff, (row_number() OVER ranking)::INT AS rank_no,
       l_orderkey, revenue, o_orderdate
FROM unshipped
WINDOW ranking AS (
    PARTITION BY c_mktsegment, cutoff ORDER BY revenue DESC NULLS LAST, o_orderdate, l_orderkey
)
QUALIFY rank_no <= 10
