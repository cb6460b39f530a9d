WITH split AS (
    SELECT file_name, line_no,
           string_split(regexp_replace(line, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'), '|') AS f
    FROM landing_lines
    WHERE starts_with(file_name, 'bulk/supplier.tbl')
)
SELECT s_suppkey: try_cast(f[1] AS BIGINT), s_name: f[2], s_address: f[3],
       s_nationkey: try_cast(f[4] AS BIGINT), s_phone: f[5],
       s_acctbal: try_cast(try_cast(f[6] AS DECIMAL(38, 2)) AS DECIMAL(15, 2)), s_comment: f[7]
FROM split
WHERE len(f) >= 7
  AND regexp_full_match(f[1], ' *[+-]?[0-9]+ *') AND s_suppkey IS NOT NULL
  AND regexp_full_match(f[4], ' *[+-]?[0-9]+ *') AND s_nationkey IS NOT NULL
  AND regexp_full_match(f[6], ' *[+-]?[0-9]+(\.[0-9]+)? *') AND s_acctbal IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s_suppkey ORDER BY file_name, line_no) = 1
