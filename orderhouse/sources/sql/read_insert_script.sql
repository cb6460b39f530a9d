WITH
-- include sources/insert_statements
, accepted AS MATERIALIZED (FROM insert_statements WHERE good AND table_name = 'orders')
SELECT file_name, line_no,
       o_orderkey: f[1]::BIGINT, o_custkey: f[2]::BIGINT, o_orderstatus: f[3],
       o_totalprice: f[4]::DECIMAL(15, 2), o_orderdate: f[5]::DATE, o_orderpriority: f[6],
       o_clerk: f[7], o_shippriority: f[8]::INT, o_comment: f[9]
FROM accepted
