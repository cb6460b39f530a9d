WITH
-- include plans/joined_tables
SELECT s_acctbal, s_name, n_name, p_partkey, p_mfgr, s_address, s_phone, s_comment
FROM wh_partsupp
JOIN wh_part ON p_partkey = ps_partkey
JOIN sellers ON s_suppkey = ps_suppkey
WHERE r_name = 'CORVASSE' AND p_size = 15 AND suffix(p_type, 'BRASS')
QUALIFY ps_supplycost = min(ps_supplycost) OVER (PARTITION BY p_partkey)
ORDER BY s_acctbal DESC NULLS LAST, n_name, s_name NULLS FIRST, p_partkey, s_suppkey
LIMIT 100
