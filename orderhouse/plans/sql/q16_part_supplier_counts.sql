SELECT p_brand, p_type, p_size, count(DISTINCT ps_suppkey) AS supplier_cnt
FROM wh_part
JOIN wh_partsupp ON ps_partkey = p_partkey
ANTI JOIN wh_supplier
    ON s_suppkey = ps_suppkey AND regexp_matches(s_comment, '(?s)Customer.*Complaints')
WHERE p_size IN (3, 9, 14, 19, 23, 36, 45, 49)
  AND p_brand != 'Brand#45' AND NOT starts_with(p_type, 'MEDIUM POLISHED')
GROUP BY ALL
ORDER BY 4 DESC, 1, 2, 3
