WITH RECURSIVE
-- include generation/drawn_orders
, turns AS (
    SELECT *, 7 * (i - 1) + count(*) FILTER (received <= DATE '1995-06-17')
                  OVER (PARTITION BY i ORDER BY j) AS flag_draw
    FROM drawn_lines
    WHERE k <= 0
)
SELECT CASE WHEN received > DATE '1995-06-17' THEN 'N'
            WHEN 717419739 * x % 2147483647 / 2147483647 < 0.5 THEN 'R'
            ELSE 'A' END AS l_returnflag,
       CASE WHEN shipped > DATE '1995-06-17' THEN 'O' ELSE 'F' END AS l_linestatus,
       count(*) AS count_order, sum(quantity)::DECIMAL(38, 2) AS sum_qty,
       sum(quantity * (90000 + part // 10 % 20001 + 100 * (part % 1000)) * 0.01) AS sum_base_price
FROM turns LEFT JOIN powers ON n = flag_draw
WHERE shipped <= DATE '1998-09-02'
GROUP BY ALL
