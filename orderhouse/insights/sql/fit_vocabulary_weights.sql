WITH comments (comment) AS (
    SELECT o_comment FROM wh_orders UNION ALL SELECT l_comment FROM wh_lineitem
),
words AS (SELECT unnest(regexp_extract_all(comment, '[A-Za-z]+')) AS word FROM comments),
uses (list_name, token) AS (
    SELECT 'segments', c_mktsegment FROM wh_customer
    UNION ALL SELECT 'priorities', o_orderpriority FROM wh_orders
    UNION ALL SELECT 'modes', l_shipmode FROM wh_lineitem
    UNION ALL SELECT 'instructions', l_shipinstruct FROM wh_lineitem
    UNION ALL SELECT 'containers', p_container FROM wh_part
    UNION ALL SELECT 'types', p_type FROM wh_part
    UNION ALL SELECT unnest(['nouns', 'verbs', 'adjectives', 'adverbs']), word FROM words
)
SELECT list_name, pos, token, count(uses.token) AS fitted_weight,
       fitted_weight / nullif(sum(fitted_weight) OVER (PARTITION BY list_name), 0) AS share
FROM named_lists LEFT JOIN uses USING (list_name, token)
WHERE list_name IN ('segments', 'priorities', 'modes', 'instructions', 'containers', 'types',
                    'nouns', 'verbs', 'adjectives', 'adverbs')
GROUP BY list_name, pos, token
