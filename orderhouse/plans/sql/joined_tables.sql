lines AS (
    SELECT *, l_extendedprice::DECIMAL(20, 2) * (1 - l_discount) AS net FROM wh_lineitem
),
places AS (
    SELECT n_nationkey, n_name, r_name
    FROM wh_nation LEFT JOIN wh_region ON r_regionkey = n_regionkey
),
sellers AS (SELECT * FROM wh_supplier JOIN places ON n_nationkey = s_nationkey),
buyers AS (SELECT * FROM wh_customer JOIN places ON n_nationkey = c_nationkey),
ordered AS (SELECT * FROM lines JOIN wh_orders ON o_orderkey = l_orderkey)
