WITH
-- include plans/joined_tables
, late AS (SELECT * FROM ordered WHERE l_receiptdate > l_commitdate),
waits AS (
    SELECT n_name, s_name, count(*) AS numwait
    FROM late AS own
    JOIN sellers ON s_suppkey = own.l_suppkey
    SEMI JOIN lines AS other ON other.l_orderkey = own.l_orderkey AND other.l_suppkey != s_suppkey
    ANTI JOIN late AS excuse ON excuse.l_orderkey = own.l_orderkey AND excuse.l_suppkey != s_suppkey
    WHERE own.o_orderstatus = 'F'
    GROUP BY ALL
)
SELECT n_name, (row_number() OVER ranking)::INT AS rank_no, s_name, numwait
FROM waits
WINDOW ranking AS (PARTITION BY n_name ORDER BY numwait DESC, s_name NULLS FIRST)
QUALIFY rank_no <= 100
