WITH RECURSIVE
-- include generation/drawn_orders
SELECT ((k - 1) // set_size + 1)::INT AS set_no, 32 * (k // 8) + 8 + k % 8 AS o_orderkey,
       customer AS o_custkey, ordered AS o_orderdate, count(*)::INT AS line_count,
       sum(quantity)::DECIMAL(38, 2) AS sum_qty
FROM drawn_lines
WHERE k > 0
GROUP BY 1, 2, 3, 4
