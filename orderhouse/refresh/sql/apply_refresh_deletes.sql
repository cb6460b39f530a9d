WITH named AS (SELECT DISTINCT set_no, orderkey FROM refresh_feed WHERE kind = 'delete'),
effects AS (
    SELECT orderkey, min(set_no) AS set_no,
           (SELECT count(*) FROM wh_orders WHERE o_orderkey = orderkey) AS orders,
           (SELECT count(*) FROM wh_lineitem WHERE l_orderkey = orderkey) AS lines
    FROM named
    GROUP BY orderkey
),
per_set AS (
    SELECT set_no, count(*) AS delete_keys,
           coalesce(sum(orders), 0)::BIGINT AS orders_removed,
           coalesce(sum(lines), 0)::BIGINT AS lines_removed,
           count(*) FILTER (coalesce(orders + lines, 0) = 0) AS absent_keys
    FROM named LEFT JOIN effects USING (set_no, orderkey)
    GROUP BY set_no
)
SELECT *,
       (SELECT count(*) FROM wh_orders) - (sum(orders_removed) OVER so_far)::BIGINT AS orders_left,
       (SELECT count(*) FROM wh_lineitem) - (sum(lines_removed) OVER so_far)::BIGINT AS lines_left
FROM per_set
WINDOW so_far AS (ORDER BY set_no)
