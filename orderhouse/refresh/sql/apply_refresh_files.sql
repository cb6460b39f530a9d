WITH
-- include sources/delimited_lines
, accepted AS MATERIALIZED (FROM delimited_lines WHERE good),
records AS (
    SELECT file_name, line_no, f[1]::BIGINT AS orderkey,
           CASE table_name WHEN 'orders' THEN 'order' WHEN 'lineitem' THEN 'line'
                           ELSE table_name END AS kind,
           NULL::BIGINT AS o_custkey, try_cast(f[4] AS DECIMAL(15, 2)) AS o_totalprice,
           CASE WHEN kind = 'line' THEN f[4]::INT END AS l_linenumber,
           try_cast(f[5] AS DECIMAL(15, 2)) AS l_quantity
    FROM accepted
),
loaded AS (
    FROM records
    WHERE starts_with(file_name, 'bulk/')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY kind, orderkey, l_linenumber ORDER BY file_name, line_no
    )
),
-- The delivery stands in for the stored tables, and its refresh files for the feed.
wh_orders AS (
    SELECT orderkey AS o_orderkey, o_custkey, o_totalprice FROM loaded WHERE kind = 'order'
),
wh_lineitem AS (
    SELECT orderkey AS l_orderkey, l_linenumber, l_quantity FROM loaded WHERE kind = 'line'
),
refresh_feed AS (
    SELECT * EXCLUDE (line_no), string_split(file_name, '.')[-2][2:]::INT AS set_no,
           row_number() OVER (ORDER BY string_split(file_name, '.')[-1]::INT, line_no) AS record_id
    FROM records
    WHERE regexp_full_match(file_name, 'refresh/.*\.u[0-9]{1,9}\.[0-9]{1,9}')
)
FROM (
-- include refresh/apply_refresh_sets
)
