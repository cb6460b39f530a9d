WITH shipped AS (
    SELECT *, l_extendedprice::DECIMAL(20, 2) * (1 - l_discount) AS net
    FROM wh_lineitem
    WHERE l_shipdate <= DATE '1998-09-02'
)
SELECT l_returnflag, l_linestatus,
       sum_qty: sum(l_quantity),
       sum_base_price: sum(l_extendedprice),
       sum_disc_price: sum(net),
       sum_charge: sum(net * (1 + l_tax)),
       avg_qty: avg(l_quantity),
       avg_price: avg(l_extendedprice),
       avg_disc: avg(l_discount),
       count_order: count(*)
FROM shipped
GROUP BY ALL
ORDER BY l_returnflag NULLS FIRST, l_linestatus NULLS FIRST
