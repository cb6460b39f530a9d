SELECT 'lineitem' AS table_name, year(l_shipdate)::INT AS data_year, count(*) AS row_count,
       min(l_orderkey) AS first_key, max(l_orderkey) AS last_key, sum(l_extendedprice) AS amount
FROM wh_lineitem
GROUP BY 2
UNION ALL
SELECT 'orders', year(o_orderdate)::INT, count(*), min(o_orderkey), max(o_orderkey),
       sum(o_totalprice)
FROM wh_orders
GROUP BY 2
UNION ALL
SELECT 'supplier', NULL, count(*), min(s_suppkey), max(s_suppkey), sum(s_acctbal) FROM wh_supplier
UNION ALL
SELECT 'customer', NULL, count(*), min(c_custkey), max(c_custkey), sum(c_acctbal) FROM wh_customer
UNION ALL
SELECT 'partsupp', NULL, count(*), min(ps_partkey), max(ps_partkey), sum(ps_supplycost)
FROM wh_partsupp
