links (child_table, parent_table) AS (
    VALUES ('nation', 'region'), ('supplier', 'nation'), ('customer', 'nation'),
           ('partsupp', 'part'), ('partsupp', 'supplier'), ('orders', 'customer'),
           ('lineitem', 'orders'), ('lineitem', 'part'), ('lineitem', 'supplier'),
           ('lineitem', 'partsupp')
),
children (child_table, parent_table, key) AS (
    SELECT 'nation', 'region', n_regionkey::VARCHAR FROM wh_nation
    UNION ALL SELECT 'supplier', 'nation', s_nationkey FROM wh_supplier
    UNION ALL SELECT 'customer', 'nation', c_nationkey FROM wh_customer
    UNION ALL SELECT 'partsupp', 'part', ps_partkey FROM wh_partsupp
    UNION ALL SELECT 'partsupp', 'supplier', ps_suppkey FROM wh_partsupp
    UNION ALL SELECT 'orders', 'customer', o_custkey FROM wh_orders
    UNION ALL SELECT 'lineitem', 'orders', l_orderkey FROM wh_lineitem
    UNION ALL SELECT 'lineitem', 'part', l_partkey FROM wh_lineitem
    UNION ALL SELECT 'lineitem', 'supplier', l_suppkey FROM wh_lineitem
    UNION ALL SELECT 'lineitem', 'partsupp', l_partkey || ' ' || l_suppkey FROM wh_lineitem
),
parents (parent_table, key) AS (
    SELECT 'region', r_regionkey::VARCHAR FROM wh_region
    UNION SELECT 'nation', n_nationkey FROM wh_nation
    UNION SELECT 'supplier', s_suppkey FROM wh_supplier
    UNION SELECT 'customer', c_custkey FROM wh_customer
    UNION SELECT 'part', p_partkey FROM wh_part
    UNION SELECT 'orders', o_orderkey FROM wh_orders
    UNION SELECT 'partsupp', ps_partkey || ' ' || ps_suppkey FROM wh_partsupp
)
