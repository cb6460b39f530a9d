late_arrivals AS (
    SELECT l_shipmode, o_orderpriority IN ('1-URGENT', '2-HIGH') AS is_high
    FROM wh_lineitem JOIN wh_orders ON o_orderkey = l_orderkey
    WHERE year(l_receiptdate) = 1994 AND l_shipmode IN ('MAIL', 'SHIP')
      AND l_shipdate < l_commitdate AND l_receiptdate > l_commitdate
)
