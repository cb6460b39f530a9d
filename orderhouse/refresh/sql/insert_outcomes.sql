deletes AS (SELECT orderkey, set_no FROM refresh_feed WHERE kind = 'delete'),
stored_keys (kind, orderkey, line_no) AS (
    SELECT 'order', o_orderkey, 0 FROM wh_orders
    UNION SELECT 'line', l_orderkey, l_linenumber FROM wh_lineitem
),
-- An insert's era is the number of earlier sets that deleted its order.
attempts AS (
    SELECT *, CASE WHEN kind = 'order' THEN 0 ELSE l_linenumber END AS line_no,
           (SELECT count(DISTINCT d.set_no) FROM deletes d
            WHERE d.orderkey = f.orderkey AND d.set_no < f.set_no) AS era
    FROM refresh_feed f
    WHERE kind IN ('order', 'line') AND line_no IS NOT NULL
),
effective AS (
    FROM attempts ANTI JOIN (SELECT *, 0 AS era FROM stored_keys)
        USING (kind, orderkey, line_no, era)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY kind, orderkey, line_no, era ORDER BY set_no, record_id
    )
),
lasting AS (
    FROM effective e ANTI JOIN deletes d ON d.orderkey = e.orderkey AND d.set_no >= e.set_no
),
final_orders AS (
    SELECT orderkey, o_custkey, o_totalprice, set_no, record_id FROM lasting WHERE kind = 'order'
    UNION ALL
    SELECT o_orderkey, o_custkey, o_totalprice, NULL, NULL
    FROM wh_orders ANTI JOIN deletes ON orderkey = o_orderkey
)
