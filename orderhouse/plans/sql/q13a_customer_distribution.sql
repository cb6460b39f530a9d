SELECT c_count AS ordercount, custdist
FROM (
-- include plans/q13_customer_distribution
)
ORDER BY 2 DESC, 1 DESC
