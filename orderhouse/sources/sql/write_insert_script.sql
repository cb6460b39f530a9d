WITH quoted AS (
    SELECT o_orderkey, o_custkey, o_totalprice, o_shippriority,
           $$'$$ || replace(
               COLUMNS('^o_(?:orderstatus|orderdate|orderpriority|clerk|comment)$')::VARCHAR,
               $$'$$, $$''$$
           ) || $$'$$
    FROM wh_orders
),
literals AS (SELECT coalesce(COLUMNS(*)::VARCHAR, 'NULL') AS "\0" FROM quoted)
SELECT o_orderkey::BIGINT AS o_orderkey,
       'INSERT INTO ORDERS (O_ORDERKEY, O_CUSTKEY, O_ORDERSTATUS, O_TOTALPRICE, O_ORDERDATE, '
       || 'O_ORDERPRIORITY, O_CLERK, O_SHIPPRIORITY, O_COMMENT) VALUES ('
       || concat_ws(', ', o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate,
                    o_orderpriority, o_clerk, o_shippriority, o_comment)
       || ');' AS statement
FROM literals
WHERE NOT regexp_matches(statement, '[\r\n]')
