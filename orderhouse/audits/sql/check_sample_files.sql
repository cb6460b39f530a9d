WITH copies AS (
    SELECT file_name, line_no, string_split(line, '|') AS f,
           CASE WHEN len(f) IN (9, 10) AND regexp_full_match(f[1], '-?[0-9]+')
                THEN try_cast(f[1] AS BIGINT) END AS key
    FROM landing_lines
    WHERE starts_with(file_name, 'sample/orders.tbl')
),
judged AS (
    SELECT file_name, line_no, key,
           concat_ws(',',
               CASE WHEN f[2] != concat(o_custkey) THEN 'o_custkey' END,
               CASE WHEN f[3] != concat(o_orderstatus) THEN 'o_orderstatus' END,
               CASE WHEN f[4] != concat(o_totalprice) THEN 'o_totalprice' END,
               CASE WHEN f[5] != concat(o_orderdate) THEN 'o_orderdate' END,
               CASE WHEN f[6] != concat(o_orderpriority) THEN 'o_orderpriority' END,
               CASE WHEN f[7] != concat(o_clerk) THEN 'o_clerk' END,
               CASE WHEN f[8] != concat(o_shippriority) THEN 'o_shippriority' END,
               CASE WHEN f[9] != concat(o_comment) THEN 'o_comment' END
           ) AS unequal,
           CASE WHEN key IS NULL THEN 'unreadable' WHEN o_orderkey IS NULL THEN 'missing'
                WHEN unequal = '' THEN 'equal' ELSE 'different' END AS verdict
    FROM copies LEFT JOIN wh_orders ON o_orderkey = key
)
SELECT file_name, line_no, key AS o_orderkey, verdict,
       CASE WHEN verdict = 'different' THEN unequal END AS differing
FROM judged
