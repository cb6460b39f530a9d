WITH
-- include audits/key_links
, judged AS (
    SELECT children.*, children.key IS NOT NULL AND parents.key IS NULL AS is_orphan
    FROM children LEFT JOIN parents USING (parent_table, key)
)
SELECT child_table, parent_table, count(is_orphan) AS child_rows,
       count(is_orphan) - count(key) AS null_rows,
       count(key) FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT key) FILTER (is_orphan) AS orphan_keys
FROM links LEFT JOIN judged USING (child_table, parent_table)
GROUP BY ALL
