WITH RECURSIVE
-- include generation/drawn_orders
SELECT ((k - 1) // set_size + 1)::INT AS set_no,
       (1 + (k - 1) % set_size // (set_size // 100 + 1))::INT AS segment,
       32 * (k // 8) + k % 8 AS orderkey
FROM drawn_orders
WHERE k > 0
