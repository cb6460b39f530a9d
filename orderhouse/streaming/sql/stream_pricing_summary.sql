WITH once AS (
    SELECT DISTINCT ON (l_orderkey, l_linenumber)
           *, l_extendedprice::DECIMAL(20, 2) * (1 - l_discount) AS net
    FROM wh_lineitem
)
SELECT date_trunc('month', l_shipdate)::DATE AS ship_month, l_returnflag, l_linestatus,
       count(*) AS count_order, sum(l_quantity) AS sum_qty, sum(net) AS sum_disc_price,
       sum(net * (1 + l_tax)) AS sum_charge
FROM once
WHERE l_shipdate <= DATE '1998-09-02'
GROUP BY ALL
