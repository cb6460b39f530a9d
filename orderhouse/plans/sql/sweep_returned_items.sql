WITH
-- include plans/joined_tables
, periods AS (
    SELECT (DATE '1993-02-01' + to_months(n::INT))::DATE AS period_start
    FROM range(24) AS offsets (n)
),
lost AS (
    SELECT period_start, c_custkey, c_name, sum(net) AS revenue
    FROM ordered
    JOIN buyers ON c_custkey = o_custkey
    JOIN periods ON o_orderdate >= period_start AND o_orderdate < period_start + INTERVAL 3 MONTH
    WHERE l_returnflag = 'R'
    GROUP BY ALL
)
SELECT period_start, (row_number() OVER ranking)::INT AS rank_no, c_custkey, c_name, revenue
FROM lost
WINDOW ranking AS (PARTITION BY period_start ORDER BY revenue DESC NULLS LAST, c_custkey)
QUALIFY rank_no <= 20
