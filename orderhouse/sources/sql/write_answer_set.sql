WITH
-- include plans/joined_tables
, revenues AS (
    SELECT o_orderkey, o_orderdate, o_shippriority, sum(net) AS revenue FROM ordered GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, o_orderdate NULLS FIRST, o_orderkey)
           AS row_no,
       o_orderkey, revenue,
       concat_ws('|', o_orderkey, coalesce(round(revenue, 2)::VARCHAR, 'NULL'),
                 coalesce(o_orderdate::VARCHAR, 'NULL'), coalesce(o_shippriority::VARCHAR, 'NULL'))
           AS line
FROM revenues
