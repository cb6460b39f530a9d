WITH
-- include plans/joined_tables
, leaders AS (
    SELECT l_suppkey, sum(net) AS total_revenue
    FROM lines
    WHERE l_shipdate BETWEEN DATE '1996-01-01' AND DATE '1996-03-31'
    GROUP BY l_suppkey
    QUALIFY total_revenue = max(total_revenue) OVER ()
)
SELECT s_suppkey, s_name, s_address, s_phone, total_revenue
FROM leaders JOIN wh_supplier ON s_suppkey = l_suppkey
ORDER BY s_suppkey
