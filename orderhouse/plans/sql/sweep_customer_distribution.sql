WITH pairs AS (
    FROM unnest(['special', 'pending', 'unusual', 'express']) AS adjectives (first_word),
         unnest(['packages', 'requests', 'accounts', 'deposits']) AS nouns (second_word)
),
counted AS (
    SELECT first_word, second_word, o_custkey AS c_custkey, count(*) AS placed
    FROM wh_orders JOIN pairs ON o_comment NOT LIKE '%' || first_word || '%' || second_word || '%'
    GROUP BY ALL
)
SELECT first_word, second_word, coalesce(placed, 0) AS c_count, count(*) AS custdist
FROM (FROM wh_customer, pairs) LEFT JOIN counted USING (first_word, second_word, c_custkey)
GROUP BY ALL
