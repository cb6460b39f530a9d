WITH
-- include plans/joined_tables
, shipped AS (
    SELECT l_partkey, l_suppkey, sum(l_quantity) AS quantity
    FROM lines
    WHERE year(l_shipdate) = 1994
    GROUP BY ALL
),
excess AS (
    SELECT ps_suppkey
    FROM wh_partsupp
    JOIN wh_part ON p_partkey = ps_partkey
    JOIN shipped ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
    WHERE starts_with(p_name, 'forest') AND 2 * ps_availqty::BIGINT > quantity
)
SELECT s_name, s_address
FROM sellers SEMI JOIN excess ON ps_suppkey = s_suppkey
WHERE n_name = 'HESPAVON'
ORDER BY s_name NULLS FIRST, s_address NULLS FIRST
