WITH
-- include plans/joined_tables
SELECT n_name AS nation, year(o_orderdate)::INT AS o_year,
       sum(net - ps_supplycost::DECIMAL(20, 2) * l_quantity) AS sum_profit
FROM ordered
JOIN wh_part ON p_partkey = l_partkey
JOIN sellers ON s_suppkey = l_suppkey
JOIN wh_partsupp ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
WHERE contains(p_name, 'green')
GROUP BY ALL
ORDER BY nation, o_year DESC NULLS LAST
