WITH RECURSIVE
-- include generation/drawn_orders
SELECT least(4, (i - 1) // (150 * s // 4) + 1)::INT AS chunk_no, base_key AS l_orderkey,
       j::INT AS l_linenumber, part AS l_partkey, quantity::DECIMAL(15, 2) AS l_quantity
FROM drawn_lines, sizes
WHERE k <= 0
