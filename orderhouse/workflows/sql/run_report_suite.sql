SELECT 'pricing' AS report, l_returnflag AS label, l_linestatus AS sublabel,
       count_order AS row_count, sum_charge AS amount
FROM (
-- include plans/q01_pricing_summary
)
UNION ALL
SELECT 'row_counts', lower(table_name), NULL, row_count, NULL
FROM (
-- include plans/table_row_counts
)
UNION ALL
SELECT 'customers_by_region', region, NULL, customer_count, NULL
FROM (
-- include plans/customers_by_region
)
UNION ALL
SELECT 'order_status', o_orderstatus, NULL, order_count, avg_price
FROM (
-- include plans/order_status_summary
)
