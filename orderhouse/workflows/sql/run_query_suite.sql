SELECT 1 AS query_no, count(*) AS row_count, 10 AS column_count FROM (
-- include plans/q01_pricing_summary
) UNION ALL SELECT 2, count(*), 8 FROM (
-- include plans/q02_min_cost_supplier
) UNION ALL SELECT 3, count(*), 4 FROM (
-- include plans/q03_shipping_priority
) UNION ALL SELECT 4, count(*), 2 FROM (
-- include plans/q04_order_priority
) UNION ALL SELECT 5, count(*), 2 FROM (
-- include plans/q05_local_supplier_volume
) UNION ALL SELECT 6, count(*), 1 FROM (
-- include plans/q06_forecast_revenue
) UNION ALL SELECT 7, count(*), 4 FROM (
-- include plans/q07_volume_shipping
) UNION ALL SELECT 8, count(*), 2 FROM (
-- include plans/q08_market_share
) UNION ALL SELECT 9, count(*), 3 FROM (
-- include plans/q09_product_profit
) UNION ALL SELECT 10, count(*), 8 FROM (
-- include plans/q10_returned_items
) UNION ALL SELECT 11, count(*), 2 FROM (
-- include plans/q11_important_stock
) UNION ALL SELECT 12, count(*), 3 FROM (
-- include plans/q12_shipping_modes
) UNION ALL SELECT 13, count(*), 2 FROM (
-- include plans/q13_customer_distribution
) UNION ALL SELECT 14, count(*), 1 FROM (
-- include plans/q14_promotion_effect
) UNION ALL SELECT 15, count(*), 5 FROM (
-- include plans/q15_top_supplier
) UNION ALL SELECT 16, count(*), 4 FROM (
-- include plans/q16_part_supplier_counts
) UNION ALL SELECT 17, count(*), 1 FROM (
-- include plans/q17_small_quantity_revenue
) UNION ALL SELECT 18, count(*), 6 FROM (
-- include plans/q18_large_volume_customer
) UNION ALL SELECT 19, count(*), 1 FROM (
-- include plans/q19_discounted_revenue
) UNION ALL SELECT 20, count(*), 2 FROM (
-- include plans/q20_part_promotion
) UNION ALL SELECT 21, count(*), 2 FROM (
-- include plans/q21_waiting_suppliers
) UNION ALL SELECT 22, count(*), 3 FROM (
-- include plans/q22_sales_opportunity
)
