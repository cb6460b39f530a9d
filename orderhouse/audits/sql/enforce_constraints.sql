WITH
whole_region AS (FROM wh_region WHERE COLUMNS(* EXCLUDE (r_comment)) IS NOT NULL),
single_region AS (
    FROM (SELECT DISTINCT * FROM whole_region)
    QUALIFY count(*) OVER (PARTITION BY r_regionkey) = 1
),
kept_region AS (FROM single_region),
whole_nation AS (FROM wh_nation WHERE COLUMNS(* EXCLUDE (n_comment)) IS NOT NULL),
single_nation AS (
    FROM (SELECT DISTINCT * FROM whole_nation)
    QUALIFY count(*) OVER (PARTITION BY n_nationkey) = 1
),
kept_nation AS (
    FROM single_nation
    SEMI JOIN kept_region ON r_regionkey = n_regionkey
),
whole_supplier AS (FROM wh_supplier WHERE COLUMNS(*) IS NOT NULL),
single_supplier AS (
    FROM (SELECT DISTINCT * FROM whole_supplier)
    QUALIFY count(*) OVER (PARTITION BY s_suppkey) = 1
),
kept_supplier AS (
    FROM single_supplier
    SEMI JOIN kept_nation ON n_nationkey = s_nationkey
),
whole_part AS (FROM wh_part WHERE COLUMNS(*) IS NOT NULL),
single_part AS (
    FROM (SELECT DISTINCT * FROM whole_part)
    QUALIFY count(*) OVER (PARTITION BY p_partkey) = 1
),
kept_part AS (FROM single_part),
whole_partsupp AS (FROM wh_partsupp WHERE COLUMNS(*) IS NOT NULL),
single_partsupp AS (
    FROM (SELECT DISTINCT * FROM whole_partsupp)
    QUALIFY count(*) OVER (PARTITION BY ps_partkey, ps_suppkey) = 1
),
kept_partsupp AS (
    FROM single_partsupp
    SEMI JOIN kept_part ON p_partkey = ps_partkey
    SEMI JOIN kept_supplier ON s_suppkey = ps_suppkey
),
whole_customer AS (FROM wh_customer WHERE COLUMNS(*) IS NOT NULL),
single_customer AS (
    FROM (SELECT DISTINCT * FROM whole_customer)
    QUALIFY count(*) OVER (PARTITION BY c_custkey) = 1
),
kept_customer AS (
    FROM single_customer
    SEMI JOIN kept_nation ON n_nationkey = c_nationkey
),
whole_orders AS (FROM wh_orders WHERE COLUMNS(*) IS NOT NULL),
single_orders AS (
    FROM (SELECT DISTINCT * FROM whole_orders)
    QUALIFY count(*) OVER (PARTITION BY o_orderkey) = 1
),
kept_orders AS (
    FROM single_orders
    SEMI JOIN kept_customer ON c_custkey = o_custkey
),
whole_lineitem AS (FROM wh_lineitem WHERE COLUMNS(*) IS NOT NULL),
single_lineitem AS (
    FROM (SELECT DISTINCT * FROM whole_lineitem)
    QUALIFY count(*) OVER (PARTITION BY l_orderkey, l_linenumber) = 1
),
kept_lineitem AS (
    FROM single_lineitem
    SEMI JOIN kept_orders ON o_orderkey = l_orderkey
    SEMI JOIN kept_partsupp ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
),
sizes (table_name, rows_in, whole, single, kept) AS (
    VALUES
    ('region', (SELECT count(*) FROM wh_region), (SELECT count(*) FROM whole_region),
     (SELECT count(*) FROM single_region), (SELECT count(*) FROM kept_region)),
    ('nation', (SELECT count(*) FROM wh_nation), (SELECT count(*) FROM whole_nation),
     (SELECT count(*) FROM single_nation), (SELECT count(*) FROM kept_nation)),
    ('supplier', (SELECT count(*) FROM wh_supplier), (SELECT count(*) FROM whole_supplier),
     (SELECT count(*) FROM single_supplier), (SELECT count(*) FROM kept_supplier)),
    ('part', (SELECT count(*) FROM wh_part), (SELECT count(*) FROM whole_part),
     (SELECT count(*) FROM single_part), (SELECT count(*) FROM kept_part)),
    ('partsupp', (SELECT count(*) FROM wh_partsupp), (SELECT count(*) FROM whole_partsupp),
     (SELECT count(*) FROM single_partsupp), (SELECT count(*) FROM kept_partsupp)),
    ('customer', (SELECT count(*) FROM wh_customer), (SELECT count(*) FROM whole_customer),
     (SELECT count(*) FROM single_customer), (SELECT count(*) FROM kept_customer)),
    ('orders', (SELECT count(*) FROM wh_orders), (SELECT count(*) FROM whole_orders),
     (SELECT count(*) FROM single_orders), (SELECT count(*) FROM kept_orders)),
    ('lineitem', (SELECT count(*) FROM wh_lineitem), (SELECT count(*) FROM whole_lineitem),
     (SELECT count(*) FROM single_lineitem), (SELECT count(*) FROM kept_lineitem))
)
SELECT table_name, rows_in, rows_in - whole AS null_rows, whole - single AS duplicate_rows,
       single - kept AS orphan_rows, kept AS row_count
FROM sizes
