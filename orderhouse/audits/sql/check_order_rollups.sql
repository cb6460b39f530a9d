WITH charges AS (
    SELECT DISTINCT l_orderkey, l_linenumber, coalesce(l_linestatus = 'F', false) AS shipped,
           (l_extendedprice * 100)::HUGEINT * (100 - (l_discount * 100)::HUGEINT) // 100
               * (100 + (l_tax * 100)::HUGEINT) // 100 AS cents
    FROM wh_lineitem
),
rollups AS (
    SELECT l_orderkey, count(*) AS lines,
           CASE WHEN count(cents) = count(*) THEN sum(cents)::DECIMAL(36, 0) * 0.01 END AS total,
           CASE WHEN bool_and(shipped) THEN 'F' WHEN bool_or(shipped) THEN 'P'
                ELSE 'O' END AS status
    FROM charges
    GROUP BY l_orderkey
)
SELECT o_orderkey, coalesce(lines, 0) AS line_count, o_totalprice,
       total::DECIMAL(38, 2) AS expected_total, o_orderstatus, status AS expected_status,
       (o_totalprice = total) IS TRUE AS total_ok, (o_orderstatus = status) IS TRUE AS status_ok
FROM wh_orders LEFT JOIN rollups ON l_orderkey = o_orderkey
WHERE NOT (total_ok AND status_ok)
