WITH
-- include plans/joined_tables
SELECT r_name AS region, count(*) AS customer_count
FROM buyers
WHERE r_name IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1
