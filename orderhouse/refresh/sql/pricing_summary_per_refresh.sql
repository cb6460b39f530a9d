WITH
-- include refresh/insert_outcomes
, ever_present AS (
    SELECT orderkey AS l_orderkey, set_no AS added_in, COLUMNS('^l_')
    FROM effective
    WHERE kind = 'line'
    UNION ALL BY NAME
    SELECT *, (SELECT min(set_no) FROM refresh_feed) AS added_in FROM wh_lineitem
)
SELECT state.set_no, l_returnflag, l_linestatus, count(*) AS count_order,
       sum(l_quantity) AS sum_qty,
       sum(l_extendedprice::DECIMAL(20, 2) * (1 - l_discount)) AS sum_disc_price
FROM (SELECT DISTINCT set_no FROM refresh_feed) AS state
JOIN ever_present ON added_in <= state.set_no
ANTI JOIN deletes d ON d.orderkey = l_orderkey AND d.set_no BETWEEN added_in AND state.set_no
WHERE l_shipdate <= DATE '1998-09-02'
GROUP BY ALL
