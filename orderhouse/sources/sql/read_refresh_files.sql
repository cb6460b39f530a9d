WITH
-- include sources/delimited_lines
, changes AS (
    SELECT file_name, CASE WHEN good THEN f[1]::BIGINT END AS orderkey,
           CASE table_name WHEN 'orders' THEN 'order' WHEN 'lineitem' THEN 'line' ELSE 'delete' END
               AS kind
    FROM delimited_lines
    WHERE regexp_full_match(
        file_name, 'refresh/(orders\.tbl|lineitem\.tbl|delete)\.u[0-9]{1,9}\.[0-9]{1,9}'
    )
)
SELECT file_name,
       string_split(file_name, '.')[-2][2:]::INT AS set_no,
       string_split(file_name, '.')[-1]::INT AS segment,
       kind, count(orderkey) AS accepted, count(*) - count(orderkey) AS rejected,
       count(DISTINCT orderkey) AS order_keys, min(orderkey) AS first_key, max(orderkey) AS last_key
FROM changes
GROUP BY file_name, kind
