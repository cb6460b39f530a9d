sizes AS (SELECT (count(*) + 149) // 150 AS s, 2147483647::BIGINT AS m FROM wh_orders),
-- powers holds x = 16807^n mod m. It is built by doubling the known stretch of the sequence.
doubling (xs) AS (
    SELECT [16807::BIGINT]
    UNION ALL
    SELECT xs || list_transform(xs, lambda x: x * last % 2147483647)
    FROM (SELECT xs, xs[-1] AS last FROM doubling)
    WHERE len(xs) < (SELECT 1840 * s + 2000 FROM sizes)
),
powers AS (
    SELECT generate_subscripts(xs, 1) AS n, unnest(xs) AS x
    FROM doubling
    WHERE len(xs) = (SELECT max(len(xs)) FROM doubling)
),
lists AS (
    SELECT map_from_entries(list((list_name, tokens))) AS tokens_of
    FROM (SELECT list_name, list(token ORDER BY pos) AS tokens FROM named_lists GROUP BY ALL)
)
