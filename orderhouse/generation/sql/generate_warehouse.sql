WITH RECURSIVE
-- include generation/drawn_orders
, first_fields (table_name, key) AS (
    SELECT 'region', pos - 1 FROM named_lists WHERE list_name = 'regions'
    UNION ALL SELECT 'nation', pos - 1 FROM named_lists WHERE list_name = 'nations'
    UNION ALL SELECT 'supplier', n FROM powers, sizes WHERE n <= s
    UNION ALL SELECT 'customer', n FROM powers, sizes WHERE n <= 15 * s
    UNION ALL SELECT 'part', n FROM powers, sizes WHERE n <= 20 * s
    UNION ALL SELECT 'partsupp', (n + 3) // 4 FROM powers, sizes WHERE n <= 80 * s
    UNION ALL SELECT 'orders', base_key FROM drawn_orders WHERE k <= 0
    UNION ALL SELECT 'lineitem', base_key FROM drawn_lines WHERE k <= 0
),
-- include sources/table_layouts
SELECT table_name, count(key) AS row_count, coalesce(sum(key), 0)::DECIMAL(38, 0) AS key_sum
FROM layouts LEFT JOIN first_fields USING (table_name)
GROUP BY ALL
