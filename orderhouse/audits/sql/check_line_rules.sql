WITH judged AS (
    SELECT quantity: l_quantity % 1 = 0 AND l_quantity BETWEEN 1 AND 50,
           discount: l_discount BETWEEN 0 AND 0.10,
           tax: l_tax BETWEEN 0 AND 0.08,
           price: l_extendedprice = l_quantity::DECIMAL(20, 2) * p_retailprice,
           ship_date: l_shipdate - o_orderdate BETWEEN 1 AND 121,
           commit_date: l_commitdate - o_orderdate BETWEEN 30 AND 90,
           receipt_date: l_receiptdate - l_shipdate BETWEEN 1 AND 30,
           line_status: l_linestatus = ['F', 'O'][1 + (l_shipdate > DATE '1995-06-17')::INT],
           return_flag: list_contains(
               [['R', 'A'], ['N']][1 + (l_receiptdate > DATE '1995-06-17')::INT], l_returnflag
           )
    FROM wh_lineitem
    LEFT JOIN wh_orders ON o_orderkey = l_orderkey
    LEFT JOIN wh_part ON p_partkey = l_partkey
),
tallies AS (
    SELECT [count(nullif(COLUMNS(*), false)), count(COLUMNS(*)), count(*)] AS "\0" FROM judged
)
SELECT rule_name, n[1] AS passed, n[2] - n[1] AS failed, n[3] - n[2] AS undecided
FROM tallies UNPIVOT (n FOR rule_name IN (COLUMNS(*)))
