WITH
-- include plans/joined_tables
SELECT sellers.n_name AS supp_nation, buyers.n_name AS cust_nation,
       year(l_shipdate)::INT AS l_year, sum(net) AS revenue
FROM ordered
JOIN sellers ON s_suppkey = l_suppkey
JOIN buyers ON c_custkey = o_custkey
WHERE year(l_shipdate) IN (1995, 1996)
  AND list_sort([sellers.n_name, buyers.n_name]) = ['GORVANTH', 'HESPAVON']
GROUP BY ALL
ORDER BY ALL
