WITH RECURSIVE offers AS (
    SELECT DISTINCT ps_partkey, ps_suppkey
    FROM wh_partsupp SEMI JOIN wh_supplier ON s_suppkey = ps_suppkey
),
neighbours AS (
    SELECT DISTINCT a.ps_suppkey AS here, b.ps_suppkey AS there
    FROM offers a JOIN offers b USING (ps_partkey)
),
reached (origin, here) AS (
    SELECT s_suppkey, s_suppkey FROM wh_supplier
    UNION
    SELECT origin, there FROM reached JOIN neighbours USING (here) WHERE there > origin
),
members AS (SELECT here AS s_suppkey, min(origin) AS pool_id FROM reached GROUP BY ALL),
pools AS (
    SELECT pool_id, count(DISTINCT s_suppkey) AS pool_size,
           count(DISTINCT ps_partkey) AS pool_products
    FROM members LEFT JOIN offers ON ps_suppkey = s_suppkey
    GROUP BY ALL
)
SELECT s_suppkey, pool_id, pool_size, pool_products FROM members JOIN pools USING (pool_id)
