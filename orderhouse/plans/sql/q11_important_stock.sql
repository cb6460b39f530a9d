WITH
-- include plans/joined_tables
, stock AS (
    SELECT ps_partkey, sum(ps_supplycost::DECIMAL(20, 2) * ps_availqty) AS value
    FROM wh_partsupp JOIN sellers ON s_suppkey = ps_suppkey
    WHERE n_name = 'HESPAVON'
    GROUP BY ALL
)
SELECT * FROM stock
QUALIFY value * (SELECT count(*) FROM wh_supplier) > sum(value) OVER ()
ORDER BY value DESC, ps_partkey
