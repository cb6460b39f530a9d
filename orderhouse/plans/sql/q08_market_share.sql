WITH
-- include plans/joined_tables
SELECT year(o_orderdate)::INT AS o_year,
       coalesce(sum(net) FILTER (sellers.n_name = 'CALVETH'), 0)::DOUBLE
           / nullif(sum(net), 0)::DOUBLE AS mkt_share
FROM ordered
JOIN wh_part ON p_partkey = l_partkey
JOIN sellers ON s_suppkey = l_suppkey
JOIN buyers ON c_custkey = o_custkey
WHERE year(o_orderdate) IN (1995, 1996)
  AND buyers.r_name = 'BELMORRA' AND p_type = 'ECONOMY ANODIZED STEEL'
GROUP BY o_year
ORDER BY o_year
