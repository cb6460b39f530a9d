WITH kept AS (
    FROM refresh_feed
    WHERE kind = 'order' OR kind = 'line' AND l_linenumber IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (
        PARTITION BY set_no, orderkey, CASE WHEN kind = 'line' THEN l_linenumber END
    )
)
SELECT set_no, orderkey,
       CASE WHEN min(kind) != max(kind) THEN 'matched'
            WHEN min(kind) = 'order' THEN 'no_lines' ELSE 'no_order' END AS state,
       max(o_totalprice) FILTER (kind = 'order') AS o_totalprice,
       count(*) FILTER (kind = 'line') AS line_count,
       sum(l_extendedprice) FILTER (kind = 'line') AS sum_price,
       (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) // 1000000 AS wait_seconds
FROM kept
GROUP BY set_no, orderkey
