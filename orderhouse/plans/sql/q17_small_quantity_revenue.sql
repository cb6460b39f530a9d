WITH small AS (
    SELECT l_extendedprice
    FROM wh_lineitem JOIN wh_part ON p_partkey = l_partkey
    WHERE p_brand = 'Brand#23' AND p_container = 'MED BOX'
    WINDOW product AS (PARTITION BY p_partkey)
    QUALIFY 5 * l_quantity * count(l_quantity) OVER product < sum(l_quantity) OVER product
)
SELECT sum(l_extendedprice)::DOUBLE / 7 AS avg_yearly FROM small
