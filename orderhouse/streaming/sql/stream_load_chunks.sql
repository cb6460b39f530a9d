WITH
-- include sources/delimited_lines
SELECT file_name, count(*) FILTER (good) AS loaded, count(*) FILTER (NOT good) AS rejected,
       sum(CASE WHEN good THEN f[6]::DECIMAL(15, 2) END) AS sum_price
FROM delimited_lines
WHERE starts_with(file_name, 'bulk/lineitem.tbl')
GROUP BY ALL
