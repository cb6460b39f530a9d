WITH
-- include plans/joined_tables
SELECT c_mktsegment, count(*) AS customer_count, avg(c_acctbal) AS avg_balance
FROM buyers
WHERE r_name IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS FIRST
