SELECT sum(l_extendedprice::DECIMAL(20, 2) * l_discount) AS revenue
FROM wh_lineitem
WHERE year(l_shipdate) = 1994 AND l_discount IN (0.05, 0.06, 0.07) AND l_quantity < 24
