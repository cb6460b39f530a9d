stored_values (stored_in, column_name, value) AS (
    SELECT 'region', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_region)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'nation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_nation)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'supplier', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_supplier)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'part', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_part)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'partsupp', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_partsupp)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_customer)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_orders)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lineitem', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_lineitem)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
),
all_values AS (
    SELECT substr(table_name, 4) AS table_name, column_name, data_type, stored_in, value
    FROM information_schema.columns LEFT JOIN stored_values USING (column_name)
    WHERE starts_with(columns.table_name, 'wh_')
)
