WITH quantities AS (SELECT l_orderkey, sum(l_quantity) AS sum_qty FROM wh_lineitem GROUP BY ALL)
SELECT c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice, sum_qty
FROM quantities
JOIN wh_orders ON o_orderkey = l_orderkey
JOIN wh_customer ON c_custkey = o_custkey
WHERE sum_qty > 300
ORDER BY o_totalprice DESC NULLS LAST, o_orderdate NULLS FIRST, o_orderkey
LIMIT 100
