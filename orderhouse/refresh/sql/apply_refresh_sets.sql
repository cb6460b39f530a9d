WITH
-- include refresh/insert_outcomes
, final_lines AS (
    SELECT orderkey, count(*) AS lines, sum(l_quantity) AS sum_qty
    FROM (
        SELECT orderkey, l_quantity FROM lasting WHERE kind = 'line'
        UNION ALL
        SELECT l_orderkey, l_quantity FROM wh_lineitem ANTI JOIN deletes ON orderkey = l_orderkey
    )
    GROUP BY ALL
)
SELECT orderkey, final_orders.orderkey IS NOT NULL AS has_order, o_totalprice,
       set_no AS source_set, coalesce(lines, 0) AS line_count, sum_qty
FROM final_orders FULL JOIN final_lines USING (orderkey)
