WITH
-- include plans/joined_tables
, classes (brand, containers, largest, fewest) AS (
    VALUES ('Brand#12', ['SM CASE', 'SM BOX', 'SM PACK', 'SM PKG'], 5, 1),
           ('Brand#23', ['MED BAG', 'MED BOX', 'MED PKG', 'MED PACK'], 10, 10),
           ('Brand#34', ['LG CASE', 'LG BOX', 'LG PACK', 'LG PKG'], 15, 20)
)
SELECT sum(net) AS revenue
FROM lines
JOIN wh_part ON p_partkey = l_partkey
JOIN classes ON brand = p_brand
WHERE list_contains(containers, p_container) AND p_size BETWEEN 1 AND largest
  AND l_quantity BETWEEN fewest AND fewest + 10
  AND l_shipinstruct = 'DELIVER IN PERSON' AND l_shipmode IN ('AIR', 'AIR REG')
