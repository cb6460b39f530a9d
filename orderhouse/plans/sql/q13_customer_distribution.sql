WITH counted AS (
    SELECT * FROM wh_orders WHERE NOT regexp_matches(o_comment, '(?s)special.*requests')
),
per_customer AS (
    SELECT (SELECT count(*) FROM counted WHERE o_custkey = c_custkey) AS c_count FROM wh_customer
)
SELECT c_count, count(*) AS custdist
FROM per_customer
GROUP BY ALL
ORDER BY 2 DESC, 1 DESC
