WITH
-- include sources/delimited_lines
, accepted AS MATERIALIZED (
    FROM delimited_lines WHERE good AND starts_with(file_name, 'bulk/lineitem.tbl')
)
SELECT file_name, line_no,
       l_orderkey: f[1]::BIGINT, l_partkey: f[2]::BIGINT, l_suppkey: f[3]::BIGINT,
       l_linenumber: f[4]::INT, l_quantity: f[5]::DECIMAL(15, 2),
       l_extendedprice: f[6]::DECIMAL(15, 2), l_discount: f[7]::DECIMAL(15, 2),
       l_tax: f[8]::DECIMAL(15, 2), l_returnflag: f[9], l_linestatus: f[10],
       l_shipdate: f[11]::DATE, l_commitdate: f[12]::DATE, l_receiptdate: f[13]::DATE,
       l_shipinstruct: f[14], l_shipmode: f[15], l_comment: f[16]
FROM accepted
