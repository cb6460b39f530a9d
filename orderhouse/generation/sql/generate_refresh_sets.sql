WITH RECURSIVE
-- include generation/drawn_orders
, chosen AS (
    SELECT ((k - 1) // set_size + 1)::INT AS set_no, (k - 1) % set_size AS place,
           32 * (k // 8) + k % 8 AS old_key, set_size, line_count
    FROM drawn_orders
    WHERE k > 0 AND set_no IN (1, 75, 150)
)
SELECT set_no, 'order' AS kind, (1 + place // ((set_size + 99) // 100))::INT AS segment,
       old_key + 8 AS orderkey, line_count::INT AS line_count
FROM chosen
UNION ALL
SELECT set_no, 'delete', (1 + place // (set_size // 100 + 1))::INT, old_key, NULL FROM chosen
