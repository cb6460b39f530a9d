WITH per_key (table_name, copies, versions) AS (
    SELECT 'region', count(*), count(DISTINCT t) FROM wh_region t GROUP BY r_regionkey
    UNION ALL SELECT 'nation', count(*), count(DISTINCT t) FROM wh_nation t GROUP BY n_nationkey
    UNION ALL SELECT 'supplier', count(*), count(DISTINCT t) FROM wh_supplier t GROUP BY s_suppkey
    UNION ALL SELECT 'part', count(*), count(DISTINCT t) FROM wh_part t GROUP BY p_partkey
    UNION ALL SELECT 'customer', count(*), count(DISTINCT t) FROM wh_customer t GROUP BY c_custkey
    UNION ALL SELECT 'orders', count(*), count(DISTINCT t) FROM wh_orders t GROUP BY o_orderkey
    UNION ALL SELECT 'partsupp', count(*), count(DISTINCT t) FROM wh_partsupp t
    GROUP BY ps_partkey, ps_suppkey
    UNION ALL SELECT 'lineitem', count(*), count(DISTINCT t) FROM wh_lineitem t
    GROUP BY l_orderkey, l_linenumber
),
-- include sources/table_layouts
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys,
       row_count - distinct_keys AS surplus_rows
FROM layouts LEFT JOIN per_key USING (table_name)
GROUP BY table_name
