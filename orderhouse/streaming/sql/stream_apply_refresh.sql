WITH
-- include refresh/insert_outcomes
SELECT orderkey,
       CASE WHEN final_orders.orderkey IS NULL THEN 'absent'
            WHEN record_id IS NULL THEN 'original' ELSE 'inserted' END AS state,
       record_id AS source_record, o_custkey, o_totalprice
FROM (SELECT DISTINCT orderkey FROM refresh_feed WHERE kind IN ('order', 'delete'))
LEFT JOIN final_orders USING (orderkey)
