WITH
-- include audits/key_links
, judged AS (
    SELECT parent_table, child_table, key,
           key NOT IN (
               SELECT c.key FROM children c
               WHERE c.child_table = links.child_table AND c.parent_table = links.parent_table
           ) AS is_unused
    FROM links LEFT JOIN parents USING (parent_table)
    WHERE parent_table IN ('customer', 'orders', 'part', 'supplier')
)
SELECT parent_table, child_table, count(key) AS parent_rows,
       count(key) FILTER (is_unused IS NOT FALSE) AS unreferenced,
       count(key) FILTER (is_unused) AS surely_unreferenced
FROM judged
GROUP BY ALL
