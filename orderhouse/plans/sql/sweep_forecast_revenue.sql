WITH grid AS (
    SELECT y::INT AS ship_year, (d * 0.01)::DECIMAL(15, 2) AS discount, q::INT AS quantity
    FROM range(1993, 1998) AS years (y), range(2, 10) AS rates (d), range(24, 26) AS bounds (q)
)
SELECT ship_year, discount, quantity, count(l_orderkey) AS line_count,
       sum(l_extendedprice::DECIMAL(20, 2) * l_discount) AS revenue
FROM grid
LEFT JOIN wh_lineitem
    ON year(l_shipdate) = ship_year AND abs(l_discount - discount) <= 0.01 AND l_quantity < quantity
GROUP BY ALL
