SELECT o_orderkey::BIGINT AS o_orderkey, ordinal_position::INT AS col_no, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE o_orderkey)))
JOIN information_schema.columns USING (column_name)
WHERE table_name = 'wh_orders'
