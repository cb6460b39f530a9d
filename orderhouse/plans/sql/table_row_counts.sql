SELECT 'REGION' AS table_name, count(*) AS row_count FROM wh_region
UNION ALL SELECT 'NATION', count(*) FROM wh_nation
UNION ALL SELECT 'SUPPLIER', count(*) FROM wh_supplier
UNION ALL SELECT 'PART', count(*) FROM wh_part
UNION ALL SELECT 'PARTSUPP', count(*) FROM wh_partsupp
UNION ALL SELECT 'CUSTOMER', count(*) FROM wh_customer
UNION ALL SELECT 'ORDERS', count(*) FROM wh_orders
UNION ALL SELECT 'LINEITEM', count(*) FROM wh_lineitem
