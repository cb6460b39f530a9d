WITH RECURSIVE squaring (c_custkey, exponent, base, x) AS (
    SELECT c_custkey, (c_custkey % 2147483646 + 2147483646) % 2147483646,
           16807::BIGINT, 1140279430::BIGINT
    FROM wh_customer
    UNION ALL
    SELECT c_custkey, exponent // 2, base * base % 2147483647,
           CASE WHEN exponent % 2 = 1 THEN x * base % 2147483647 ELSE x END
    FROM squaring
    WHERE exponent > 0
),
nouns AS (
    SELECT pos, token, sum(weight) OVER (ORDER BY pos) AS running, sum(weight) OVER () AS total
    FROM named_lists
    WHERE list_name = 'nouns' AND weight > 0
)
SELECT c_custkey, arg_min(token, pos) AS category
FROM squaring LEFT JOIN nouns ON running >= 1 + floor(x / 2147483647 * total)
WHERE exponent = 0
GROUP BY ALL
