SELECT l_returnflag, l_linestatus, count_order, sum_qty, avg_price
FROM (
-- include plans/q01_pricing_summary
)
ORDER BY l_returnflag NULLS FIRST, l_linestatus NULLS FIRST
