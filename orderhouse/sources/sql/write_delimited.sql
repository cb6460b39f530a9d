SELECT concat(
    l_orderkey, '|', l_partkey, '|', l_suppkey, '|', l_linenumber, '|',
    CASE WHEN l_quantity % 1 = 0 THEN l_quantity::BIGINT::VARCHAR ELSE l_quantity::VARCHAR END, '|',
    l_extendedprice, '|', l_discount, '|', l_tax, '|', l_returnflag, '|', l_linestatus, '|',
    l_shipdate, '|', l_commitdate, '|', l_receiptdate, '|', l_shipinstruct, '|', l_shipmode, '|',
    l_comment, '|'
) AS line
FROM wh_lineitem
WHERE NOT regexp_matches(
    concat(l_returnflag, l_linestatus, l_shipinstruct, l_shipmode, l_comment), '[|\r\n]'
)
